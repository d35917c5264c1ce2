"""Small document tables made up for the tests, odd rows included."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n string, spans string"


def documents(spark, texts, first_id=1):
    """One row per text; the last columns clash with names that operators use inside."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or ""), "k", "n", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark, texts=()):
    """The given texts, then null, empty, blank and very long ones, a repeated row and a row of nulls."""
    docs = documents(spark, [*texts, None, "", " \n\t ", "word " * 40_000])
    return docs.unionAll(docs.where("doc_id = 1")).unionAll(spark.createDataFrame([(None,) * 8], SCHEMA))
