from logcellar.llm.__main__ import main
from tests.llm.building import read_table_rows


def test_job_writes_one_row_per_document(spark, corpus, tmp_path):
    main(["document_fingerprints", corpus, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out")).select("doc_id")
    assert sorted(output_df.collect()) == sorted(
        read_table_rows(corpus, "documents", "doc_id")
    )
