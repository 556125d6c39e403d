"""Texts and tables that operators rarely see. All data is made up for the tests."""

import os
import subprocess
import sys

from jsonflow.llm import benchmark_index, language, packing, personal_data, quality, tokens


def test_a_million_spaces_are_tokenised_as_the_library_does(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokens.tokenizer_path())
    texts = [" " * 1_100_000, "a" + "\n" * 1_100_000 + "b"]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_tokens for r in tokens.count_tokens(table, tokens.tokenizer_path()).orderBy("doc_id").collect()] == want
    packed = packing.pack_documents(table, tokens.tokenizer_path()).groupBy("doc_id").sum("length").orderBy("doc_id").collect()
    assert [r[1] for r in packed] == [n + 1 for n in want]


def test_numbers_are_no_letters_and_unlabelled_tables_pass(spark):
    texts = spark.createDataFrame([(1, "² ½ ①", None), (2, "some words", None), (3, None, None)], "doc_id long, text string, lang string")
    learnt = language.train_language_model(spark.createDataFrame([(9, "these are english words", "en"), (8, "² ½", "xx")], texts.schema))
    assert [r.lang_pred for r in language.identify_languages(texts, learnt).orderBy("doc_id").collect()] == ["und", "en", "und"]
    assert language.train_language_model(texts) is None
    assert [(r.lang_pred, r.rejected) for r in language.identify_languages(texts, None).orderBy("doc_id").collect()] == [("und", True), ("und", False), ("und", True)]
    model = quality.train_quality_model(texts, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(texts, model).collect()} == {0.5}


def test_overlapping_personal_data_is_masked_whole(spark):
    rows = [("call +33.1.42.68.53.00 now", "x"), ("a@b.co, 10.0.0.1 and é a@b.co!", "y"), (None, None), ("nothing 12", "z")]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "text string, has_digit string"))
    assert [tuple(r) for r in masked.collect()] == [("call [PHONE] now", "x"), ("[EMAIL], [IP] and é [EMAIL]!", "y"), (None, None), ("nothing 12", "z")]


PROGRAM = """
import sys
sys.path.insert(0, sys.argv[1])
from jsonflow.llm import benchmark_index, language, quality
from jsonflow.session import local_session
sys.path.remove(sys.argv[1])
spark = local_session(2, 2)
rows = [(i, "these are plain english words number " + str(i) * (i % 3), "en", i % 2) for i in range(20)]
texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
print(
    "found",
    language.identify_languages(texts, language.train_language_model(texts)).where("lang_pred = 'en'").count(),
    quality.score_quality(texts, quality.train_quality_model(texts, texts)).count(),
    benchmark_index.find_benchmark_phrases(texts, texts.selectExpr("doc_id item_id", "text")).where("contaminated").count(),
)
"""


def test_workers_need_not_have_this_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH" and not name.startswith("PYSPARK_GATEWAY")}
    done = subprocess.run([sys.executable, "-c", PROGRAM, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "found 20 20 20" in done.stdout, done.stderr[-3000:]


def test_pipeline_keeps_one_of_each_copy(spark, tmp_path):
    import corpus_pipeline

    text = "this is a long enough text about nothing in particular, written for a test of the whole pipeline"
    rows = [(1, text, "en"), (1, text, "en"), (None, text, "en"), (2, text + " indeed", "en"), (3, "mail me at a@b.co please, it is quite urgent by now", "en"), (4, "1234", None), (5, None, None)]
    for name, docs in (("some", rows), ("none", [])):
        folder = tmp_path / name
        spark.createDataFrame(docs, "doc_id long, text string, place string").withColumnRenamed("place", "lang").write.parquet(str(folder / "documents.parquet"))
        spark.createDataFrame([(1, "a phrase of the benchmark")], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
        packed = corpus_pipeline.run(spark, str(folder)).collect()
        assert len({(r.doc_id, r.piece) for r in packed}) == len(packed) == (2 if docs else 0)
