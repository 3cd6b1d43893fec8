import os

import pytest
from pyspark.errors import AnalysisException

from conftest import data_dir
from vaultflow.session import read_text, replace_text
from vaultflow.sources.tables import InputTables


def test_only_optional_tables_may_be_absent(spark, scratch):
    tables = InputTables(spark, scratch)
    assert tables.read("vault_metadata").count() == 0
    for name in ("raw_logs", "blocks", "heads", "traces"):
        with pytest.raises(AnalysisException):
            tables.read(name)
    assert InputTables(spark, f"file:{data_dir('odd')}").read("raw_logs").count() > 0


def test_run_pointer_is_replaced_as_a_whole(spark, scratch):
    for text in ("first", "second"):
        replace_text(spark, f"{scratch}/CURRENT", text)
        assert read_text(spark, f"{scratch}/CURRENT") == text
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == ["CURRENT"]
