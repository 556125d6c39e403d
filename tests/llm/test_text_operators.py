"""Corpus operators on small tables built here, against plain Python versions of each. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from jsonflow.llm import benchmark_index, fingerprints, language, main_text, ngram_join, packing, personal_data, quality, tokens

ODD = [None, "", " ", "\n\n", "!?", "one", "é ñ ß 漢字", "a  b \n c ", "x" * 50_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(i, text, "clash", 1.5) for i, text in enumerate(ODD)] + [(9, ODD[9], "clash", 1.5), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score double")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_token_counts_equal_the_library(spark, odd_texts):
    from tokenizers import Tokenizer

    extra = ["don't  they'll 's", "a<|endoftext|> b", "tab\t and   more   x", " lead", "trail ", "a \x1c b"]
    texts = odd_texts.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    library = Tokenizer.from_file(tokens.tokenizer_path())
    want = []
    for doc_id, text in texts.collect():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 512))
    assert rows_of(tokens.count_tokens(texts, tokens.tokenizer_path())) == sorted(want, key=repr)


def test_packing_is_gapless_and_tight(spark, odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokens.tokenizer_path())
    long = spark.createDataFrame([(50, "word " * 3000), (51, "word " * 1023)], "doc_id long, text string")
    texts = odd_texts.select("doc_id", "text").union(long)
    pieces = packing.pack_documents(texts, tokens.tokenizer_path()).toPandas()
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts.collect())
    assert pieces.length.sum() == total and pieces.length.max() <= 1024
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum().tolist()[:-1]] and group.length.sum() <= 1024
    one = pieces[pieces.doc_id == 50].sort_values("piece")
    assert one.piece.tolist() == list(range(len(one))) and one.start.tolist() == [0, *one.length.cumsum().tolist()[:-1]]
    assert pieces.sequence_id.nunique() <= -(-total // 1024) + 1


def test_packing_plan_places_each_piece_once():
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 40) for length in rng.sample(range(1, 65), 30)}
    places = packing.plan_places(counts, 64).tolist()
    used = {}
    for length, count in counts.items():
        runs = sorted(p for p in places if p[0] == length)
        assert runs[0][1] == 0
        for (_, rank, first, offset), end in zip(runs, [r[1] for r in runs[1:]] + [count]):
            for k in range(end - rank):
                used.setdefault(first + k, []).append((offset, length))
    for parts in used.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64
    gaps = []  # best fit, longest first, one piece at a time
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        best = min((g for g in gaps if g >= length), default=None)
        if best is not None:
            gaps.remove(best)
        gaps.append((64 if best is None else best) - length)
    assert len(used) == len(gaps)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda m, d: True,
        "ip": lambda m, d: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m, d: 13 <= len(d) <= 19 and luhn(d),
        "phone": lambda m, d: 9 <= len(d) <= 15,
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text) if checks[k](m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_equals_plain_search(spark, odd_texts):
    rng = random.Random(2)
    parts = ["a@b.c", "x.y+z@mail-1.example.org", "_d@e", "@", ".", "1.2.3.4", "256.1.1.1", "0255.000.1.9", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "7", " ", "-", "é", "漢", "\n", "+49 30 1234", "1" * 40]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(400)] + ["1" * 30_000 + "@", "call (555) 010-1234 now", "DE89 3704 0044 0532 0130 00 x", "DE88370400440532013000"]
    df = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").union(odd_texts.select("doc_id", "text"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert len(found) == len(texts) + len(ODD) + 1
    for doc_id, text in df.collect():
        want = base_spans(text or "")
        got = found[doc_id]
        assert got.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text, want, got.spans)
        assert got.spans.split(",")[: len(want)] == (want or got.spans.split(",")[:0])
    assert found[1401].spans == "local_phone:5:19" and found[1402].spans == "iban:0:27" and found[1403].spans == ""
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(df.selectExpr("doc_id", "text", "'kept' as more")).collect()}
    assert masked[1401].text == "call [LOCAL_PHONE] now" and masked[1401].more == "kept" and masked[0].text is None


def brute_components(texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if label[j] < label[i] and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    label[i], changed = label[j], True
    return sorted((i, len(sets[i]), label[i]) for i in sets)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = dict(enumerate(["", None, "  ", "one", "ONE ", "one two", "a b c d", "A b C d", "a b c d e f g h", "x a b c d e f g h"]))
    bases = [rng.choices(words, k=rng.choice([8, 40, 120])) for _ in range(8)]
    for i in range(10, 130):
        copy = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts[i] = " ".join(copy)
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component string")
    want = brute_components(texts)
    assert sorted(map(tuple, ngram_join.link_near_duplicates(df).collect())) == want
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 300)  # groups dealt into blocks
    assert sorted(map(tuple, ngram_join.link_near_duplicates(df).collect())) == want


def test_sets_with_a_common_passage_are_not_compared(monkeypatch):
    rng = np.random.default_rng(1)
    passage = np.arange(30, dtype="uint64")
    sets = [np.concatenate([passage, own]) for own in np.unique(rng.integers(100, 1 << 60, (300, 20), "uint64"), axis=1)]
    sets.append(np.append(sets[7][:-1], np.uint64(99)))
    compared = []
    overlaps = ngram_join.PrefixTree.overlaps
    monkeypatch.setattr(ngram_join.PrefixTree, "overlaps", lambda tree, present, others: compared.extend(others) or overlaps(tree, present, others))
    assert ngram_join.linked_groups(sets).tolist() == [*range(300), 7]
    assert compared == [300]


def test_near_duplicates_of_odd_rows(odd_texts):
    found = rows_of(ngram_join.link_near_duplicates(odd_texts))
    assert len(found) == len(ODD) + 2
    assert (10, 1, 9) in found and found.count((9, 1, 9)) == 2 and (None, 1, None) in found and (0, 0, 0) in found


def test_benchmark_phrases_equal_plain_search():
    rng = random.Random(4)

    def brute(items, text):
        words = benchmark_index.words_of(text)
        hit, names = [False] * len(words), set()
        for item, phrase in items:
            own = benchmark_index.words_of(phrase)
            size = min(10, len(own))
            for a in range(len(own) - size + 1) if own else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[a : a + size]:
                        names.add(str(item))
                        hit[at : at + size] = [True] * size
        return len(words), sum(hit), names

    for _ in range(40):
        words = [f"w{i}" for i in range(rng.choice([1, 2, 4, 30]))]
        items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(5)] + [(9, None)]
        texts = [None, "", "!?"] + [" ".join(rng.choices([*words, "x"], k=rng.choice([1, 12, 60]))) + " " + (rng.choice(items)[1] or "") for _ in range(8)]
        for text, (size, spans, names) in zip(texts, benchmark_index.Benchmark(items).search(texts)):
            assert (size, int((spans[:, 1] - spans[:, 0]).sum()), names) == brute(items, text)


def test_benchmark_phrases_are_cut_out(spark, odd_texts):
    phrase = "the quick brown fox jumps over the lazy dog again today"
    df = spark.createDataFrame([(1, f"Före, {phrase.upper()}! Après.", "k"), (2, "clean text", "k"), (3, None, "k")], "doc_id long, text string, spans string")
    items = spark.createDataFrame([(7, phrase), (8, None)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_index.find_benchmark_phrases(df, items).collect()}
    assert (found[1].n_hit, found[1].n_items, found[1].contaminated, found[2].contaminated, found[3].n_words) == (11, 1, True, False, 0)
    cleaned = {r.doc_id: (r.text, r.spans) for r in benchmark_index.remove_benchmark_phrases(df, items).collect()}
    assert cleaned == {1: ("Före, ! Après.", "k"), 2: ("clean text", "k"), 3: (None, "k")}
    assert benchmark_index.find_benchmark_phrases(odd_texts, items.limit(0)).where("contaminated").count() == 0


def test_large_benchmarks_are_searched_in_parts(spark, odd_texts, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    phrases = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate([3, 12, 15, 200, 9, 30, 30])] + [(7, None), (8, "!" * 500), (9, "one")]
    texts = [(100 + i, " ".join(rng.choices(words, k=20) + rng.choice(phrases[:7])[1].split()[-60:] + rng.choice(phrases[:7])[1].split())) for i in range(60)]
    df = spark.createDataFrame(texts, "doc_id long, text string").union(odd_texts.select("doc_id", "text"))
    items = spark.createDataFrame(phrases, "item_id long, text string")
    whole = rows_of(benchmark_index.find_benchmark_phrases(df, items)), rows_of(benchmark_index.remove_benchmark_phrases(df, items))
    monkeypatch.setattr(benchmark_index, "MOST_BENCHMARK_CHARACTERS", 300)
    assert (rows_of(benchmark_index.find_benchmark_phrases(df, items)), rows_of(benchmark_index.remove_benchmark_phrases(df, items))) == whole


def test_fingerprints_follow_the_next_text(spark, odd_texts):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = {i * 3: " ".join(rng.choices(words, k=rng.randrange(40, 300))) for i in range(300)} | {901: None, 902: "", 903: "ab"}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, range string").repartition(5)
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(df).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    near = np.array([(r.near_edited, r.near_next) for r in found.values() if r.n_chars > 100])
    assert near[:, 0].mean() > near[:, 1].mean() + 0.1 and near.min() >= 0 and near.max() <= 1
    odd = fingerprints.fingerprint_edits(odd_texts).collect()
    assert len(odd) == len(ODD) + 2 and len({r.fingerprint for r in odd if r.doc_id in (9, 10)}) == 1


def test_learned_operators_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id", "left")
    languages = language.document_languages(spark, tables).join(truth, "doc_id").where("held_out").toPandas()
    assert (languages.lang == languages.lang_pred).mean() > 0.95 and languages.rejected.mean() < 0.01
    scores = quality.document_quality(spark, tables).join(truth, "doc_id").where("held_out and quality is not null").toPandas()
    assert (scores.quality == scores.predicted).mean() > 0.93 and scores.score.between(0, 1).all()


def test_learned_operators_on_odd_rows(spark, odd_texts):
    model = language.LanguageModel([("the cat and the dog and the house", "en"), ("der Hund und die Katze und das Haus", "de")])
    found = {r.doc_id: r for r in language.identify_languages(odd_texts, model).collect()}
    assert {found[i].lang_pred for i in range(5)} == {"und"} and found[9].lang_pred in ("en", "de")
    kept = language.keep_known_languages(odd_texts, model)
    assert kept.columns == odd_texts.columns and kept.where("doc_id < 5").count() == 0
    judge = quality.QualityModel([("A plain line of words.", 1), ("x x x x x x", 0)])
    assert quality.score_quality(odd_texts, judge).where("score between 0 and 1").count() == len(ODD) + 2
    assert language.train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_rare_languages_are_learnt(spark):
    rng = random.Random(6)
    words = {"en": "the house and a dog with this that", "de": "der Hund und das Haus mit nicht eine", "fi": "talo koira ja tämä ei ole hän minä"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(["en"] * 6000 + ["de"] * 3000 + ["fi"] * 2)]
    rows += [(20_000, "This is the dog.", "en")] * 5000 + [(30_000 + i, f"{i}", "fi") for i in range(3000)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(model.languages) == set(words)
    names, _, near = model.nearest(["minä ja koira ja talo", "das Haus und der Hund"])
    assert names.tolist() == ["fi", "de"] and near.all()


def test_main_text_of_pages(spark):
    tree = main_text.train_tree(spark)
    pages = {
        1: "<nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>bold</b>&nbsp;line.<p>Yes.<div class='ad'>Buy now and save a lot.</div></article><footer>&copy; us",
        2: None,
        3: "",
        4: "<article><p>Cut off in the midd",
        5: "<script>var a = '<p>no</p>';</script><main><p title='a > b'>Kept text.</p><form>Your name</form><section id=comments><p>A long reader comment that goes on and on.</p></section></main>",
        6: "no tags at all, just one line of text that has more than a few words in it so that it reads like a story told to someone who listens",
    }
    df = spark.createDataFrame([(i, "u", h, "x") for i, h in pages.items()], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(df, tree).collect()}
    assert found[1] == "Title & more First bold line. Yes." and found[2] == found[3] == ""
    assert found[4] == "Cut off in the midd" and found[5] == "Kept text."


def test_hidden_elements_end_where_they_should():
    def text(page):
        return " ".join(b.text for b in main_text.blocks_of(page))

    assert text("<html><head><title>No</title><meta charset=utf-8><body><p>Kept.") == "Kept."
    assert text("<head><style>p {}</style><p>Kept.</p>") == "Kept."
    assert text("<p>One <svg width='1' />two <math/>three</p><p>four <svg><text>no</text></svg>five</p>") == "One two three four five"
    assert text("<svg-icon name=x></svg-icon><p>One</p><video-player src=x><p>Two</p>") == "One Two"
    assert text("<p>One</p><button>Two<p>Three</p>") == "One Two Three"
    assert text("<p>One</p><SCRIPT>var a = '</scripts>'; </Script ><p>Two</p><script>no <p>no</p>") == "One Two"


def test_class_names_of_articles_are_no_furniture(spark):
    tree = main_text.train_tree(spark)
    story = "<p>" + "A plain line of the story that goes on for a while with more words. " * 3 + "</p>"
    pages = {
        1: f"<article class='post tag-cookies'><h1>Title</h1>{story}<p><a href='/s'>Source</a></p></article>",
        2: f"<main class='menu'><article class='social hidden post'><h1>Title</h1>{story}</article></main>",
        3: f"<body class='has-sidebar'><div>{story}{story}</div></body>",
        4: f"<article><div class='article-header'><h1>Title</h1></div>{story}<article class='comment'>{story}</article><div id=cookie_notice>{story}</div></article>",
    }
    df = spark.createDataFrame([(i, "u", h) for i, h in pages.items()], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(df, tree).collect()}
    line = " ".join(re.sub("<.*?>", "", story).split())
    assert found == {1: f"Title {line} Source", 2: f"Title {line}", 3: f"{line} {line}", 4: f"Title {line}"}


def test_stories_are_found_without_telling_tags(spark):
    """Pages made up for the test: the same short texts are main text among paragraphs, and none among links."""
    tree = main_text.train_tree(spark)

    def used(node) -> set:
        return {node[0]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()

    assert {0, 2} <= used(tree) and used(tree) & {4, 6}  # words, place and a neighbour's link density
    rng = random.Random(4)
    right = total = 0
    for _ in range(60):
        def text(low, high):
            return " ".join(rng.choices("sun rain wind snow cloud storm heat frost".split(), k=rng.randint(low, high)))

        teasers = [(f"<p>{text(5, 30)}</p><p><a href='/x'>{text(3, 12)}</a></p>", 0) for _ in range(4)]
        story = [(f"<p>{text(*rng.choice([(6, 20), (30, 90)]))}</p>", 1) for _ in range(8)]
        parts = teasers[:2] + story + teasers[2:]
        blocks = main_text.blocks_of("".join(f"<div{' keep' if keep else ''}>{part}</div>" for part, keep in parts))
        hits = [main_text.is_main(tree, f) == b.keep for b, f in zip(blocks, main_text.features(blocks))]
        right, total = right + sum(hits), total + len(hits)
    assert right / total > 0.9


def test_links_inside_articles_stay(spark):
    tree = main_text.train_tree(spark)
    for n in (1, 2, 4, 9, 30):
        for m in (1, 4, 9, 30):
            blocks = main_text.blocks_of(f"<article><p>{'word ' * n}</p><p><a href='/s'>{'link ' * m}</a></p><p>{'word ' * n}</p></article>")
            assert all(main_text.is_main(tree, f) for f in main_text.features(blocks)), (n, m)


def test_only_attributes_hide_elements(spark):
    tree = main_text.train_tree(spark)
    pages = [
        "<article data-title='The hidden cost'><p>Kept.</p></article>", "<article title=\"a class='ad' hidden \"><p>Kept.</p></article>",
        "<article data-hidden=no><p>Kept.</p></article>", "<article><p>Kept.</p><div HIDDEN><p>No.</p></div><div style='color:red; display: none'>No.</div><div hidden=''>No.</div></article>",
    ]
    df = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in main_text.extract_main_text(df, tree).collect()} == {"Kept."}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    path = tokens.tokenizer_path()
    for result in (
        tokens.count_tokens(none, path), packing.pack_documents(none, path), ngram_join.link_near_duplicates(none), personal_data.find_personal_data(none),
        benchmark_index.find_benchmark_phrases(none, items), fingerprints.fingerprint_edits(none), personal_data.mask_personal_data(none),
    ):
        assert result.collect() == []
