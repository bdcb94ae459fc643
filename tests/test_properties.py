"""Property tests: the integer rule on generated text, and results that ignore partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import cleaning, profile
from tests.test_occurrence_jobs import _whole_by_decimal

_digits = st.text(alphabet="0123456789", min_size=0, max_size=22)
_numberish = st.builds(
    lambda pad, sign, ip, dot, fp, exp, esign, edigits: (
        pad + sign + ip + (dot if dot else "") + (fp if dot else "")
        + ((exp + esign + edigits) if exp and edigits else "") + pad),
    st.sampled_from(["", " ", "  "]), st.sampled_from(["", "+", "-"]), _digits,
    st.sampled_from(["", "."]), _digits, st.sampled_from(["", "e", "E"]),
    st.sampled_from(["", "+", "-"]), st.text(alphabet="0123456789", min_size=0, max_size=3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(_numberish, st.text(max_size=6)), min_size=1, max_size=40))
def test_text_rule_matches_exact_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in cleaning.coerce_integers(df, ["v"]).collect()]
    assert got == [_whole_by_decimal(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
                min_size=1, max_size=40))
def test_float_rule_matches_exact_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in cleaning.coerce_integers(df, ["v"]).collect()]
    assert got == [_whole_by_decimal(v) for v in values]


def test_profile_does_not_depend_on_partitioning(spark, sf_small):
    from tidewater import jobs
    occ = jobs.occurrences(spark, sf_small)
    one = sorted(profile.null_profile(occ.coalesce(1)).collect())
    many = sorted(profile.null_profile(occ.repartition(7)).collect())
    assert one == many
