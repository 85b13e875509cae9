"""Corpus operations against brute-force versions on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tradeload.llm import (
    chat,
    decontamination,
    host_rules,
    language_model,
    licences,
    mixing,
    near_duplicates,
    quality,
    token_files,
    urls,
)
from tradeload.llm.tables import new_folder, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def words_from(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{i}" for i in rng.integers(0, 4000, n)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and ids, near copies."""
    base = words_from(1, 400)
    near = base.copy()
    near[100] = "changed"
    rows = [
        (1, " ".join(base), "en", "a", 1), (2, " ".join(near), "en", "a", 1), (3, " ".join(base).upper(), "en", None, 1),
        (3, " ".join(base).upper(), "en", None, 1), (4, None, None, None, None), (5, "", "en", "b", 0),
        (6, "one two", "en", "b", 7), (7, "One\ttwo ", "en", "b", 8), (8, " ".join(words_from(2, 60_000)), "de", "c", 1),
        (9, "x y z " * 40, "en", "b", 240), (None, "null id text of five words", "en", "b", 1),
        (10, "é ü\n\né ü\n \na#b", "fr", "b", 12),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_chat_round_trip_and_turn_order(spark):
    # Made-up turns, some with the template's own marks inside.
    turns = [
        (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "#### </turn>\n \\- \\\\"),
        (2, 0, "assistant", None), (2, 1, None, "a: b"), (2, 1, "User", "x"), (2, 2, "odd: role", "### User: "),
        (None, 0, "user", "u"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    found = {r[0]: r for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")), "valid", "segments").collect()}
    for conv in (1, 2, None):
        expected = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [tuple(t) for t in found[conv][1]] == [(r, x) for _, r, x in expected]
    assert [found[c][2] for c in (1, 2, None)] == [True, False, False]
    assert [s["text"] for s in found[1][3] if s["loss"]] == ["#\\-#\\-## <\\-/turn>\n \\\\- \\\\\\\\"]


def test_host_rule_measures_match_brute_force(odd_documents):
    def measures(text):
        words, windows, covered = WORD.findall(text or ""), {}, set()
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        for places in windows.values():
            if len(places) > 1:
                covered |= {j for i in places for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    found = host_rules.apply_host_rules(odd_documents).collect()
    expected = Counter((r.doc_id, *measures(r.text)) for r in odd_documents.collect())
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert {r.doc_id for r in found if r.base_failed} == {4, 5, 6, 7, 9, 10, None}


def test_near_duplicates_group_copies_and_near_copies(odd_documents):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd_documents).collect()}
    assert found == {
        (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 6, False),
        (8, 8, True), (9, 9, True), (None, None, True), (10, 10, True),
    }
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 4, 5, 6, 8, 9, 10]


def test_large_group_of_near_copies_is_connected(spark):
    base, rng, rows = words_from(3, 300), np.random.default_rng(4), []
    for i in range(400):
        text = base.copy()
        for at in rng.integers(0, 300, i % 4):
            text[at] = f"new{i}"
        rows.append((i, " ".join(text), "en", "a", 1))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS))
    assert found.where("component_id <> 0").count() == 0


def test_pipeline_drops_near_copies_from_a_similarity_of_80_percent(spark):
    base = words_from(6, 304)
    near = [f"new{i}" if i in (20, 80, 140, 200, 260, 290) else w for i, w in enumerate(base)]  # 270 of 330 shingles shared
    documents = spark.createDataFrame([(1, " ".join(base), "en", "a", 1), (2, " ".join(near), "en", "a", 1)], DOCUMENTS)
    assert near_duplicates.near_duplicates(documents).where("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, documents, "").collect()] == [1]


@pytest.mark.parametrize("block", [256, 16])
def test_members_of_large_nodes_far_from_the_centre_are_connected(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "LEVELS", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base, rows = words_from(5, 300), []

    def changed(text, places, word):
        return [word if i in places else w for i, w in enumerate(text)]

    for i in range(200):
        rows.append((i, " ".join(changed(base, {i}, "new")), "en", "a", 1))
    # Each of these is similar to one member of the group, and that one to the centre.
    for i in range(12):
        near = changed(base, {10 + i, 60 + i, 110 + i}, f"near{i}")
        far = changed(near, {160 + i, 185 + i, 210 + i, 235 + i}, f"far{i}")
        rows += [(200 + 2 * i, " ".join(near), "en", "a", 1), (201 + 2 * i, " ".join(far), "en", "a", 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS))
    assert found.where("component_id <> 0").count() == 0


def test_a_block_of_near_copies_is_compared_at_once(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 64)
    monkeypatch.setattr(near_duplicates.Similarity, "alike", None)  # a step per pair would take too long in large groups
    rng = np.random.default_rng(5)
    base, texts = rng.integers(0, 10**6, 200), []
    for changes in rng.integers(1, 5, 60).tolist():
        words = base.copy()
        words[rng.integers(0, 200, changes)] = rng.integers(0, 10**6, changes)
        texts.append(words.astype(str).tolist())
    column = pa.array([" ".join(words) for words in texts])
    names = [str(i).encode() for i in range(60)]
    table = pa.table({
        "class": names, "root": names, "outside": [i < 30 for i in range(60)],
        "marks": near_duplicates._sketch(column).field("marks"), "set": near_duplicates._full_sets(column),
    })
    sets = [{tuple(words[i : i + 5]) for i in range(196)} for words in texts]
    pairs = [(i, j) for i in range(30) for j in range(30, 60) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    found = [(int(r["a"]), int(r["b"])) for r in near_duplicates.Similarity(85).block_links(table).to_pylist()]

    def groups(links):
        group = list(range(60))
        for a, b in links:
            group = [group[b] if g == group[a] else g for g in group]
        return {frozenset(i for i in range(60) if group[i] == g) for g in group}

    assert set(found) <= set(pairs) and len(found) < len(pairs) < 900 and groups(found) == groups(pairs)


def test_benchmark_passages_match_brute_force(spark, odd_documents):
    item = words_from(1, 400)[50:75]
    items = [(1, " ".join(item)), (2, "One, TWO"), (3, None), (4, "..."), (5, " ".join(item[5:20])), (6, "x y z x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern, windows = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}
    for key, text in items:
        words = pattern.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(key))

    def expected(text):
        words, hit, found = pattern.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if keys := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= keys
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        return len(words), len(hit), len(found), digest, bool(hit)

    wanted = Counter((r.doc_id, *expected(r.text)) for r in odd_documents.collect())
    assert Counter(map(tuple, decontamination.contamination(odd_documents, benchmark).collect())) == wanted
    many = decontamination.find_passages(odd_documents, benchmark, words_per_pass=1).select(
        "doc_id", "passages.n_words", decontamination.words_hit(F.col("passages.spans")), F.size("passages.items")
    )
    assert Counter(map(tuple, many.collect())) == Counter(w[:4] for w in wanted.elements())
    clean = decontamination.remove_passages(odd_documents, benchmark)
    assert clean.dtypes == odd_documents.dtypes
    assert not decontamination.contamination(clean, benchmark).where("n_items > 0 and n_words > 100").count()


@pytest.mark.parametrize(("percent", "changes"), [(80, 7), (85, 5)])
def test_pairs_among_pages_of_one_template_are_found(spark, percent, changes):
    """500 pairs just above the threshold, in 1,000 pages that share seven tenths of their passages."""
    rng, template, rows = np.random.default_rng(percent), words_from(3, 300), []
    for pair in range(500):
        page = template + [f"p{pair}x{i}" for i in range(60)]
        other = page.copy()
        for place in rng.choice(np.arange(5, 355, 6), changes, replace=False).tolist():
            other[place] = f"c{pair}x{place}"
        rows += [(2 * pair, " ".join(page)), (2 * pair + 1, " ".join(other))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    component = {r.doc_id: r.component_id for r in found}
    assert all(c // 2 == d // 2 for d, c in component.items())
    assert sum(component[2 * i + 1] == 2 * i for i in range(500)) >= 475


def test_later_trees_make_at_most_one_row_per_text_of_a_large_group(spark, monkeypatch):
    tables = []

    def recorded(df, name):
        tables.append((name, stored(df, name)))
        return tables[-1][1]

    monkeypatch.setattr(near_duplicates, "stored", recorded)
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    rows = [(i, " ".join(words_from(3, 300) + [f"p{i}x{n}" for n in range(60)])) for i in range(120)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80)
    assert found.where("kept").count() == 120
    later = [name for name, _ in tables].index("deep")
    made = sum(table.count() for name, table in tables[later:] if name == "nodes")
    assert 0 < made <= 120 * (near_duplicates.Similarity(80).trees - near_duplicates.TREES)


def test_mix_meets_targets_without_exceeding_limits(odd_documents):
    sized = odd_documents.select("doc_id", "source", F.size(F.split("text", r"\s+")).alias("size"))
    rows = mixing.mix_sources(sized).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.taken <= 2 * max(r["size"] or 0, 0) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(sized.repartition(7)).collect()))
    clashing = odd_documents.selectExpr("*", "1 size", "2 taken", "3 slot", "4 document", "5 _key", "6 id")
    assert mixing.mixed_documents(clashing).dtypes == clashing.dtypes
    assert mixing.mixed_documents(clashing).count()


def test_token_stage_takes_rows_that_no_file_holds(spark, odd_documents):
    rows = corpus_pipeline.write_token_files(spark, odd_documents, "")
    assert rows.count() == odd_documents.count()
    assert corpus_pipeline.write_token_files(spark, odd_documents.limit(0), "").count() == 0


def test_token_files_keep_the_weights_in_every_stretch(spark, monkeypatch):
    rows = [(i, " ".join(words_from(i, 100)), "abc"[i % 3], f"line\nbreak {i}") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, note string")

    def order():
        mixed = stored(mixing.mixed_documents(documents), "mixed")
        found = corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()
        return [r.doc_id for r in found]

    ids = order()
    sources = np.array([i % 3 for i in ids])
    shares = np.bincount(sources) / len(ids)
    assert shares == pytest.approx([4 / 9, 10 / 27, 5 / 27], abs=0.002)
    for stretch in np.array_split(sources, 10):
        assert np.bincount(stretch, minlength=3) / len(stretch) == pytest.approx(shares, abs=0.05)
    monkeypatch.setattr(mixing, "GOLDEN", 0.0)
    assert order() != ids


def test_targets_reshare_what_exceeds_a_source():
    assert mixing.source_targets([100, 100, 100], mixing.MixPlan()) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.source_targets([0, 0], mixing.MixPlan()) == [0, 0]


def test_token_files_round_trip(spark, odd_documents):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_folder(spark, "tokens")
    shards = stored(token_files.write_token_files(odd_documents, path, folder), "shards")
    found = {(r.doc_id, r.start): (r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(shards, folder).collect()}
    tokenizer, at = Tokenizer.from_file(path), 0
    for row in sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert found[row.doc_id, at] == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_both_encoders_agree():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["It's <|endoftext|> a b É", None, "", "  12 x,y\n", "<|ENDOFTEXT|> a<|EndOfText|> A<|endoftext|>"])
    by_word, whole = (list(kind(tokenizer, 1).encode(texts)) for kind in (token_files.WordEncoder, token_files.TextEncoder))
    assert by_word[0][0].tolist() == whole[0][0].tolist()
    assert by_word[0][1].tolist() == whole[0][1].tolist()


def test_encoding_needs_little_memory_beside_the_texts():
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, _ = token_files._encoder(tokenizer_file, 1)
    texts = pa.array(["some words of a long text " * 40] * 4000)  # 4 MB
    list(encoder.encode(texts.slice(0, 10)))
    tracemalloc.start()
    try:
        for _ in encoder.encode(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


def test_language_model_matches_brute_force(odd_documents):
    texts = {r.doc_id: [*WORD.findall(lower(r.text)), "\n"] for r in odd_documents.where("doc_id <> 3").collect()}
    training = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10]
    words = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip(["\n", *t], t, strict=False))
    triples = Counter(p for t in training for p in zip(["\n", *t], t, t[1:], strict=False))
    contexts = Counter(w for _, w in pairs)

    def discounts(counts):
        found = Counter(min(c, 5) for c in counts)
        return language_model.Discounts.of([found[i] for i in range(1, 6)]).values

    before = Counter((b, c) for _, b, c in triples) + Counter({p: n for p, n in pairs.items() if p[0] == "\n"})
    high, low, mass, behind = discounts(before.values()), discounts(contexts.values()), Counter(), Counter()
    for (a, _), n in before.items():
        mass[a] += high[min(n, 3)]
        behind[a] += n
    top, pair_mass = discounts(triples.values()), Counter()
    for (a, b, _), n in triples.items():
        pair_mass[a, b] += top[min(n, 3)]
    spare = sum(low[min(n, 3)] for n in contexts.values()) / len(pairs) / (len(words) + 1)

    def probability(a, b):
        usual = max(contexts[b] - low[min(contexts[b], 3)], 0) / len(pairs) + spare
        n = before[a, b]
        return (n - high[min(n, 3)] + mass[a] * usual) / behind[a] if behind[a] else usual

    def after_two(a, b, c):
        n, total = triples[a, b, c], pairs[a, b]
        return (n - top[min(n, 3)] * (n > 0) + pair_mass[a, b] * probability(b, c)) / total if total else probability(b, c)

    for row in language_model.score_documents(odd_documents.where("doc_id <> 3")).collect():
        text = texts[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(text), sum(words[w] > 0 for w in text))
        expected = math.log10(probability("\n", text[0]))
        expected += sum(math.log10(after_two(*t)) for t in zip(["\n", *text], text, text[1:], strict=False))
        assert row.score == pytest.approx(expected, rel=1e-4)
        scale = sum(words.values()) + 0.1 * (len(words) + 1)
        assert row.train_tokens == sum(words.values())
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / scale) for w in text))


def test_quality_classifier_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    held = scores.where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_without_labels_scores_everything(odd_documents):
    labels = odd_documents.sparkSession.createDataFrame([], "doc_id long, quality int")
    rows = quality.score_quality(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and {r.score for r in rows} == {0.5}


def test_licence_spelling_case_and_copyright_lines_do_not_matter(spark):
    rows = [(1, "copyright 2020 someone\nRELEASED under the MIT licence!"), (2, "text\nReleased under the MIT License."), (3, None), (4, "MIT")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    assert {(r.doc_id, r.licence, *r.licences) for r in found.collect()} == {(1, "MIT", "MIT"), (2, None, "MIT"), (3, None), (4, None)}


@pytest.mark.parametrize("holder", ["Copyright (c) Jane Doe", "Copyright The Example Authors\nAll rights reserved.", "© Jane Doe"])
def test_entire_licence_texts_are_found_however_wrapped(spark, holder):
    """The copyright holders are made up for the test."""
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "MPL-2.0", "GPL-3.0", "LGPL-2.1"]
    texts = {}
    for row in licences.known_licences(spark).collect():
        texts.setdefault(row.licence, row.text)
    rows = [(name, f"{holder}\n\n{texts[name]}") for name in names]
    for width in (50, 72):
        for name in names[:6]:
            wrapped = "\n\n".join(textwrap.fill(p, width) for p in re.split(r"\n\s*\n", texts[name]))
            rows.append((name, f"{holder}\n\n{wrapped}"))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark))
    assert [(r.doc_id, r.licences) for r in found.collect() if r.doc_id not in r.licences or not r.whole_text] == []


def test_url_rules_and_trees(spark):
    labelled = [(f"http://{'win-cash' if i % 4 == 0 else 'site'}{i}.example.com/a/{i}", int(i % 4 == 0)) for i in range(400)]
    pages = [
        (1, "http://A.org/x"), (2, "http://b.a.org/no/1"), (3, None), (4, "no scheme"), (5, "http://win-cash9.example.com/a/3"),
        (6, "http://site9.example.com/a/3"), (6, "http://site9.example.com/a/3"), (7, "http://xa.org?q"),
    ]
    found = urls.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labelled, "url string, blocked int"),
        [("allow", "a.org/"), ("block", "a.org/no")],
    ).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule) for r in found if r.page_id < 3) == [(1, "a.org", "/x", "a.org/"), (2, "b.a.org", "/no/1", "a.org/no")]
    verdicts = {r.page_id: r.verdict for r in found}
    assert (verdicts[1], verdicts[2], verdicts[5], verdicts[6]) == ("allow", "block", "block", "allow")
    assert len(found) == 8 and {r.host for r in found if r.page_id in (3, 4)} == {""}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        host_rules.apply_host_rules(empty), near_duplicates.near_duplicates(empty), mixing.mix_sources(empty.withColumn("size", F.lit(1))),
        decontamination.contamination(empty, benchmark), language_model.score_documents(empty),
    ):
        assert result.count() == 0
