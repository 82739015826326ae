"""Audits from a caller's description, compared with going through the rows one by one."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from tidemark.plans.custom import audit_log
from tidemark.plans.mining import SPECS
from tidemark.plans.spec import Rule
from tidemark.plans.tyres import TYRE_LOG, audit_tyres
from tidemark.sources.tables import SchemaMismatch


def test_wrong_descriptions_are_refused_by_name(spark):
    root, known = data_dir("odd"), [s.source.name for s in SPECS]
    schema = TYRE_LOG.source.schema
    absent = replace(TYRE_LOG, source=replace(TYRE_LOG.source, schema=schema.add("Rim_Code", "string")))
    with pytest.raises(SchemaMismatch, match="Rim_Code"):
        audit_log(spark, root, absent)
    with pytest.raises(SchemaMismatch, match="Checked_On"):
        audit_log(spark, root, replace(TYRE_LOG, date_cols=("Checked_On",)))
    twice = Rule("DUP", "MISSING", "", lambda: F.lit(True), lambda: F.lit(""))
    with pytest.raises(ValueError, match="DUP"):
        audit_log(spark, root, replace(TYRE_LOG, rules=lambda: [twice]))
    assert [s.source.name for s in SPECS] == known and "tyre_inspections" not in known
