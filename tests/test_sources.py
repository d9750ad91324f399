"""Readers: declared schemas are enforced against the stored files."""

from __future__ import annotations

import os

import pytest

from fxloom.session import new_run_dir
from fxloom.sources.tables import SchemaMismatch, read_table


def test_read_fails_on_a_file_with_other_columns(spark, sf0001):
    legs = read_table(spark, sf0001, "rate_legs")
    root = new_run_dir(spark, "t-schema")
    legs.drop("seq").write.parquet(os.path.join(root, "rate_legs.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "rate_legs")
    renamed = new_run_dir(spark, "t-schema-renamed")
    legs.withColumnRenamed("exchange_rate", "rate").write.parquet(os.path.join(renamed, "rate_legs.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, renamed, "rate_legs")
    assert read_table(spark, sf0001, "rate_legs").count() == legs.count()
