"""Corpus operators against plain-Python versions, on small made-up rows."""

import os
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meetflow.llm import (
    chat,
    decontamination,
    embedding_duplicates,
    html_text,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    token_files,
    toxicity,
)
from meetflow.llm.shared import connected_components

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, tokens int"


def documents(spark, texts, first=1):
    """Rows with columns named as the operators' own, to show that they don't clash."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", 7) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    items = [" ".join(rng.choice(WORDS, n)) for n in (30, 13, 5, 1)] + ["", None, "É! W1"]
    texts = [None, "", "...", items[0].upper(), "x " * 300 + items[1], " ".join(items[0].split()[3:16]), items[2] + ". " + items[3]]
    texts += [" ".join(rng.choice(WORDS, 200)) for _ in range(5)] + [" ".join(items[0].split()[:12]), "é w1"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, item in enumerate(items):
        w = word.findall(lower(item))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k : k + n])].add(str(i))
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        w, hit, ids = word.findall(lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if match := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    ids |= match
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(ids))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["contaminated"]}


def test_passages_are_cut_out_and_the_rest_stays(spark):
    passage = " ".join(WORDS[:13])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, [f"(Before, {passage}! After.", "Clean text.", None])
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert cleaned == {1: "(Before, After.", 2: "Clean text.", 3: None}


def test_repeated_lines_match_brute_force(spark):
    common = "A line that many documents share"
    texts = [f"{common}\nown {i}" for i in range(4)] + [f" {common.upper()}\t\n{common}", "short\nshort", "short", "short", None, "", common + "\n" * 70 + common]
    texts += [f"only in two documents, {i // 2}" for i in range(2)]
    held, lines = defaultdict(set), {}
    for i, t in enumerate(texts, 1):
        lines[i] = [(x, lower(x.strip(" \t\n\x0b\x0c\r"))) for x in (t or "").split("\n")]
        for _, key in lines[i]:
            held[key].add(i)
    got = {r["document"]["doc_id"]: r for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    for i, own in lines.items():
        kept = [x for x, key in own if len(key) < 20 or len(held[key]) < 3 or i == max(held[key])]
        assert (got[i]["kept"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(own), len(own) - len(kept))


def test_linked_fingerprints_are_all_pairs_within_the_distance(spark):
    rng = np.random.default_rng(2)
    prints = [int(x) for x in rng.integers(0, 2**63, 40)]
    for p in prints[:30]:
        prints.append(p ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = near_duplicates.linked_fingerprints(spark.createDataFrame(signed, "id long, fingerprint long"))
    found = {(min(r), max(r)) for r in links.collect()}
    assert found == {(a, b) for a in range(70) for b in range(a + 1, 70) if (prints[a] ^ prints[b]).bit_count() <= 2}


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = " ".join(WORDS[:300])
    docs = documents(spark, [text, text.upper(), text.replace("w7 ", "w7  "), None, "", "another text", "w1"])
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 6, 7]
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 120)}}


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16)).astype("f4")
    near = base[:60] + rng.normal(scale=0.05, size=(60, 16)).astype("f4")
    vectors = [x.tolist() for x in (*base, *near, *([base[0]] * 5))] + [None, [0.0] * 16, [float("nan")] * 16, []]
    labels = [i % 2 for i in range(300)] + [i % 2 for i in range(60)] + [0] * 5 + [0] * 4
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels))] + [(999, base[0].tolist(), None)]
    got = {r["vec_id"]: r for r in embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = embedding_duplicates.units(vectors[:365])
    linked = (x @ x.T >= 0.93) & (np.array(labels[:365])[:, None] == np.array(labels[:365])) & ~np.eye(365, dtype=bool)
    assert [got[i]["n_links"] for i in range(365)] == linked.sum(1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (365, 366, 367, 368, 999))


@pytest.mark.parametrize(
    "page",
    [
        "<form id=all><nav><a href=x>Home</a></nav><div><h1>Title</h1>{}</div><footer>About us</footer></form>",
        "<div><nav><a href=x>Home</a> <a href=y>News</a></div><div><h1>Title</h1>{}</div>",
        "<div><header><b>Site</b></div><article><h1>Title</h1>{}</article>",
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{}<footer>By someone</footer></article>",
        "<article><div class=has-sidebar><h1>Title</h1>{}</div></article><aside>See also</aside>",
        *(
            f"<article><h1>Title</h1>{{}}<div {name}><p>A remark that is long enough to count as text.</p></div></article>"
            for name in ("class=comments-section", "id=user-comments", "class='big cookie-bar'")
        ),
    ],
)
def test_articles_stay_whole_without_what_is_beside_them(page):
    paragraph = "A sentence of the article that goes on for a while. " * 4
    assert html_text.main_text(page.format(f"<p>{paragraph}</p>" * 5)).split("\n") == ["Title", *[paragraph.strip()] * 5]


def test_tight_groups_of_embeddings_that_link_are_one_group(spark):
    rng = np.random.default_rng(5)
    centers = np.eye(32)[0] + 0.16 * np.eye(32)[1:4]
    vectors = np.repeat(centers, 20, axis=0) + rng.normal(scale=0.002, size=(60, 32))
    x = embedding_duplicates.units(vectors)
    assert (x @ x.T >= 0.93).all() and len(np.unique(vectors, axis=0)) == 60
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = embedding_duplicates.near_duplicate_vectors(rows).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(59, 0)} and sum(r["kept"] for r in got) == 1


def test_too_many_missed_embedding_links_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_audit", lambda *_: 0.5)
    rows = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError, match="50.0%"):
        embedding_duplicates.near_duplicate_vectors(rows)


def test_chat_folds_edits_and_regenerations_and_escapes_control_strings(spark):
    # a made-up log: the answer is streamed, regenerated, and the question edited
    events = [
        (1, 1, 1, "message", "user", "<s> first"),
        (1, 2, 2, "message", "assistant", "one "),
        (1, 3, 2, "delta", "assistant", "two"),
        (1, 4, 1, "edit", "user", "</s>[INST] <\\s> ok"),
        (1, 5, 2, "message", "assistant", "wrong"),
        (1, 6, 2, "regenerate", "assistant", "right <|im_end|>"),
        (1, 7, 2, "delta", "assistant", " answer"),
        (2, 1, 1, "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_back(chat.render(chat.final_messages(log))).collect()}
    assert [tuple(m) for m in read[1]["messages"]] == [("user", "</s>[INST] <\\s> ok"), ("assistant", "right <|im_end|> answer")]
    assert read[1]["loss"] == "right <|im_end|> answer"
    assert read[1]["formatted"].count("<|im_end|>") == 2 and "</s>" not in read[1]["formatted"]
    assert [tuple(m) for m in read[2]["messages"]] == [("", "")] and read[2]["loss"] == ""


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("just text &amp; more", "just text & more"),
        ("<body><nav><a href=x>Home</a></nav><article><h1>T</h1><p>One<br>two  <b>three</b><p>Four</article><footer>f</footer>", "T\nOne two three\nFour"),
        ("<head><title>t</title><script>var a='<p>x</p>'</script><body><div class='cookie-notice'>ok?</div><div><p>Long enough text here.</p><p>And some more.</p></div>", "Long enough text here.\nAnd some more."),
        ("<body><article><p>Body text of it.</p></article><div id=comments><p>Nice!</p></div><p unclosed", "Body text of it."),
    ],
)
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page) == text


def test_main_text_keeps_all_sections_and_what_surrounds_a_wrapped_body():
    long, short = "word " * 99 + "end", "few " * 30 + "end"
    links = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    for size in (long, short):
        sections = [f"<section><h2>Part</h2>{f'<p>{text}</p>' * 10}</section>" for text in (long, size)]
        for outer in ("article", "div"):
            page = f"<body>{links}<{outer}>{''.join(sections)}</{outer}></body>"
            assert html_text.main_text(page).split("\n") == ["Part", *[long] * 10, "Part", *[size] * 10]
    wrapped = f"{links}<h1>Title</h1><div>{f'<p>{long}</p>' * 5}</div>"
    assert html_text.main_text(f"<body>{wrapped}</body>").split("\n") == ["Title", *[long] * 5]
    assert html_text.main_text(f"<body><article>{wrapped}<p>Last.</p></article></body>").split("\n") == ["Title", *[long] * 5, "Last."]


@pytest.mark.parametrize("name", ["class='content has-sidebar'", "id=page-with-header", "class='page sidebar'"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_keeps_an_article_in_an_element_named_like_an_aside(name, tag):
    article = f"<{tag}><p>{'word ' * 50}end.</p><p>More of it.</p></{tag}>"
    page = f"<body><div {name}>{article}<div class='widget box'><p>Buy this.</p></div></div></body>"
    assert html_text.main_text(page) == "word " * 50 + "end.\nMore of it."


@pytest.mark.parametrize("attributes", ['title="a"b"', "alt=it's", "title='a > b' alt=\"c > d\"", 'title="never closed', "href=?a='b", "title = 'x'"])
def test_stray_quotes_in_a_tag_lose_no_text(attributes):
    # made-up markup with deliberate mistakes
    assert html_text.main_text(f"<body><p {attributes}>First part.</p><p>Second part.</p></body>") == "First part.\nSecond part."


def test_mixing_meets_its_targets(spark):
    rows = [(i, "w " * 50, "en" if i % 3 else "de", "big" if i % 4 else f"s{i % 5}", "a" if i % 7 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    targets = mixing.Targets(0.8, {"en": 0.5, "de": 0.5}, {"a": 1.0})
    weighed = mixing.probabilities(docs, F.col("topic"), targets)
    share = weighed.groupBy("document.lang").agg(F.sum(F.col("tokens") * F.col("factor")).alias("n")).collect()
    total = sum(r["n"] for r in share)
    assert all(abs(r["n"] / total - 0.5) < 0.01 for r in share)
    assert weighed.where("probability <= 0 or probability > 1").count() == 0
    assert 0 < mixing.sample(docs, F.col("topic"), targets).count() < 4000
    assert mixing.sample(docs.limit(0), F.col("topic"), targets).count() == 0


def test_a_rare_language_is_kept_whole_and_does_not_shrink_the_sample(spark, caplog):
    rows = [(i, "w " * 50, "es" if i % 200 == 0 else "de" if i % 3 == 0 else "en", f"s{i % 3 % 2}", "a" if i % 7 else "b") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    targets = mixing.Targets(0.9, {"en": 0.5, "de": 0.39, "es": 0.11}, {"a": 0.8, "b": 0.2}, size=0.6)
    weighed = mixing.probabilities(docs, F.col("topic"), targets)
    drawn = {r["lang"]: r["n"] for r in weighed.groupBy("document.lang").agg(F.sum("probability").alias("n")).collect()}
    assert drawn["es"] > 19.5 and abs(sum(drawn.values()) - 2400) < 5
    assert abs(drawn["en"] / drawn["de"] - 50 / 39) < 0.01
    assert "language es: 0.8% of the sample's tokens, target 11.0%" in caplog.text


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ['It\'s "quoted"### text…"x" ΑΣ É é <|endoftext|> 42nd', None, "", "A <|ENDOFTEXT|> b", "word " * 5000, "a \x1c b\x1d\x1ec \x1f"] + [f"Document {i}, with words." for i in range(50)]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "ids")
    token_files.write(documents(spark, texts), path, folder)
    start = 0
    for row in token_files.read(spark, folder).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row["doc_id"] - 1] or "", add_special_tokens=False).ids + [1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.document_ids(spark, folder, 3) == [1]


def test_words_that_normalising_changes_keep_their_token_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = token_files.Encoder(file.read())
    rng = np.random.default_rng(6)
    # letters that normalising splits, combining marks, and the punctuation that can follow
    pools = ["aAeZ09", "éÉüİıŞ", "\u095c\u0939\u093e\u0958", "\ufb33\u05e9\u05dc\ufb2a", "\u0301\u0307\u0323\u200d", ".,!?'-(#_", "  \t\n", "中。ﬁ가"]
    texts = ["\u092a\u0939\u093e\u095c.", "\ufb33!", "ADANAİ, x"]
    texts += ["".join(rng.choice(list(pools[rng.integers(len(pools))])) for _ in range(rng.integers(1, 15))) for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_toxicity_model_finds_marked_texts(spark):
    rng = np.random.default_rng(4)
    # made-up texts; "zorgle" stands for an insult
    texts = [" ".join([*rng.choice(WORDS, 60), *(["zorgle"] * 2 if i % 5 == 0 else [])]) for i in range(600)]
    rows = spark.createDataFrame([(t, int(i % 5 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    model = toxicity.train(rows)
    got = [r["score"] for r in toxicity.score(documents(spark, ["w1 w2 zorgle w3", "w1 w2 w3 w4 w5", None, ""]), model).orderBy("doc_id").collect()]
    assert got[0] > 0.5 and max(got[1:]) < 0.5
    assert toxicity.score(documents(spark, ["x"]), toxicity.train(rows.limit(0))).first()["score"] < 0.01


def test_languages_are_told_apart(spark):
    texts = {"en": "the thing that they were thinking of with others", "de": "der schöne garten und die kleinen häuser dort", "fr": "les élèves mangent du pain avec leurs amis"}
    rows = spark.createDataFrame([(t, k) for k, t in texts.items()] * 20, "text string, lang string")
    filters = language.train(rows)
    asked = documents(spark, ["They were with the others", "die schönen häuser", "avec les amis", None, "123 !"])
    got = [r["lang_pred"] for r in language.identify(asked, filters).orderBy("doc_id").collect()]
    assert got == ["en", "de", "fr", "und", "und"]


def test_language_filters_grow_with_their_ngrams(monkeypatch):
    monkeypatch.setattr(language, "SLOTS_LOG2", 4)
    rng = np.random.default_rng(8)
    grams = {name: rng.integers(1, 1 << 32, n).astype(np.uint64) for name, n in (("a", 5_000), ("b", 50), ("c", 0))}
    filters = language.build_filter(grams)
    for i, name in enumerate(filters.languages):
        assert (filters.contained(grams[name])[0] >> np.uint64(i) & np.uint64(1)).all()
    assert filters.false_positives.max() < 0.05
