"""Routing queries against brute-force routing of every message."""

from __future__ import annotations

import bisect
import os
import re

import brute
import pytest

from clickflow.operators.routing import parse_threshold


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _valid(req):
    if req["criterion"] == "gender":
        return True
    if req["criterion"] != "price":
        return False
    v = req["rule_value"]
    return v is not None and re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63


def test_threshold_is_checked_before_reading():
    for bad in ["abc", " 70000", "", "99999999999999999999", None]:
        with pytest.raises(ValueError):
            parse_threshold(bad)
    assert parse_threshold("+120000") == 120000
