"""The whole corpus pipeline over a small table of made-up documents."""

import random

import corpus_pipeline
from starmart.storage import new_folder

WORDS = "the of and to in that with for was on river stone garden window letter morning captain silver market quiet".split()


def prose(seed, n=300):
    """Made-up sentences with enough common words to pass for prose."""
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(n // 9))


def run(spark, rows):
    folder = new_folder(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_clean_documents_stay_and_copies_and_junk_go(spark):
    texts = {i: prose(i) for i in range(1, 7)}
    texts |= {11: texts[1].upper().lower(), 12: texts[2] + " Again.", 13: "#$% " * 50, 14: "", 15: None}
    texts[1] = texts[11]
    got = sorted(r.doc_id for r in run(spark, [(i, t, "en", "src1") for i, t in texts.items()]).collect())
    assert len(got) == 6 and {3, 4, 5, 6, 11} <= set(got)
    assert len({2, 12} & set(got)) == 1  # one of the two near copies


def test_pipeline_of_no_documents(spark):
    assert run(spark, []).count() == 0
