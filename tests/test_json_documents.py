"""Test the JSON document sink, which writes one file per partition key value."""

import json

import pytest
from pyspark.errors import AnalysisException

from ontoloom.sinks.json_documents import read_documents, write_documents
from tests.helpers import assert_same_rows


def test_writes_one_file_per_document_and_rejects_overwrite(spark, tmp_path):
    headers_df = spark.createDataFrame(
        [(key, '{"name":"é"}') for key in (1, 2)], "id long, json string"
    )
    items_df = spark.range(3).selectExpr(
        "1L as id", "-id as place", "to_json(struct(id as number)) as json"
    )
    output_dir = tmp_path / "my documents"
    write_documents(headers_df, items_df, "id", ["items"], str(output_dir))
    for key, numbers in ((1, [2, 1, 0]), (2, [])):
        (file,) = (output_dir / f"id={key}").iterdir()
        assert json.loads(file.read_bytes()) == {
            "name": "é",
            "items": [{"number": number} for number in numbers],
        }
    assert_same_rows(
        read_documents(spark, "id", str(output_dir))[1],
        [(1, f'{{"number":{n}}}') for n in range(3)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_documents(headers_df, items_df, "id", ["items"], str(output_dir))
