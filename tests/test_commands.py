"""The analysis commands, the logged-request runner and multi-part JSON exports."""

from __future__ import annotations

import json
import os
from aeroplex.functions.text import integer_text_exceeds


def test_distances_of_any_length(spark):
    big = 10**25
    values = [0, 5, -3, 2**63 - 1, 2**63, -(2**63), -(2**63) - 1, big, big + 1, -big, -big - 1]
    frame = spark.createDataFrame([(str(v),) for v in values] + [("000" + str(big),)], "d string")
    for bound in values:
        found = frame.where(integer_text_exceeds("d", bound)).collect()
        assert sorted(int(r.d) for r in found) == sorted(v for v in [*values, big] if v > bound)
