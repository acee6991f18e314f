"""Tests for the checksums used to verify loaded tables against their source data."""

import re

import pytest
from pyspark.sql import functions as F

from spendloom.functions.digests import checksum
from tests.support import make_df, rows


@pytest.mark.parametrize(
    "digests",
    [[2**63 - 1] * 3, [-(2**63)] * 3, [-1, 0, 2**21, -(2**42), 2**42 - 1], []],
)
def test_checksum_is_exact_sum_of_digests(spark, digests):
    checksum_df = make_df(
        spark, "digest bigint", [(digest,) for digest in digests]
    ).agg(checksum(F.col("digest")))
    assert rows(checksum_df) == [(sum(digests) if digests else None,)]
    assert checksum_df.dtypes[0][1] == "decimal(38,0)"


def test_checksum_avoids_per_row_decimal_cast(spark, capsys):
    spark.range(3).agg(checksum(F.col("id"))).explain()
    partial_agg_plan = re.search(r"partial_sum.*", capsys.readouterr().out)[0]
    assert "decimal" not in partial_agg_plan
