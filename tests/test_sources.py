"""Readers: declared schemas for tables and for exported document collections."""

from __future__ import annotations

import os
import tempfile

import pytest

from caseloom.sources import readers, schemas

from caseloom_helpers import data_root


def test_read_tables_rejects_unknown_names(spark):
    with pytest.raises(KeyError):
        readers.read_tables(spark, "/nowhere", ["not_a_table"])


def test_raw_tables_use_declared_schemas(spark):
    raw = readers.RawTables(spark, os.path.join(data_root(), "sf0.01"))
    assert raw.service_referrals.schema == schemas.SERVICE_REFERRALS
    assert raw.cansforms.schema == schemas.CANSFORMS


def test_document_collection_round_trips_through_json_lines(spark):
    raw = readers.RawTables(spark, os.path.join(data_root(), "sf0.01"))
    folder = tempfile.mkdtemp(prefix="forms-json-")
    raw.cansforms.write.mode("overwrite").json(folder)
    forms = readers.read_collection(spark, folder, schemas.CANSFORMS)
    assert forms.schema == schemas.CANSFORMS
    assert forms.exceptAll(raw.cansforms).count() == 0
    assert raw.cansforms.exceptAll(forms).count() == 0
