"""Strict integer parsing against a plain-Python statement of the rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.functions.keys import strict_int

# Characters mixed into the generated payloads: ASCII and fullwidth and
# Arabic-Indic digits, signs, spaces, points, exponents and letters.
ALPHABET = "0123456789０１２３４５６７８９٠١٢٣٤٥٦٧٨٩+- .eE1x"


def expected(text):
    if text is None or not re.fullmatch(r"[+-]?\d+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=60))
def test_strict_int_matches_rule(spark, texts):
    texts = texts + ["2147483647", "-2147483648", "2147483648", "+0", "-0", "00000000000000000042"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", strict_int("t").alias("v")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
