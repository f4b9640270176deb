"""The pipeline's stages keep all columns of the documents, whatever they are called."""

import corpus_pipeline


def test_stages_keep_columns(spark):
    """Made-up pages with columns named like those that the operators add, and without ``n_chars``."""
    pages = spark.range(300).selectExpr(
        "id AS doc_id", "concat('page ', id, '\\nsubscribe now') AS text", "'en' AS lang", "concat('site', id % 2) AS source",
        "'mine' AS dropped_lines", "id AS epoch", "-id AS n_tokens")
    rows = lambda df: sorted((r.doc_id, r.text, r.dropped_lines, r.epoch, r.n_tokens) for r in df.collect())
    expected = [(k, f"page {k}", "mine", k, -k) for k in range(300)]
    cleaned = corpus_pipeline.drop_boilerplate(spark, pages, "")
    assert cleaned.columns == pages.columns and rows(cleaned) == expected
    mixed = corpus_pipeline.mix_sources(spark, cleaned, "")
    assert mixed.columns == pages.columns and rows(mixed) == expected
    counted = corpus_pipeline.drop_boilerplate(spark, pages.selectExpr("*", "length(text) AS n_chars"), "")
    assert {(len(r.text), r.n_chars) for r in counted.collect()} == {(n, n) for n in (6, 7, 8)}
