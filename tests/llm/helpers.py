"""Rows that the corpus tests build."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table with ids 0, 1, ... and the given texts; columns may be lists or single values."""
    def of(name, i, default):
        value = columns.get(name, default)
        return value[i] if isinstance(value, list) else value

    return spark.createDataFrame(
        [(of("doc_id", i, i), t, of("lang", i, "en"), of("source", i, "src1"), len(t or "")) for i, t in enumerate(texts)], DOCS)
