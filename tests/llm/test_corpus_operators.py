"""Corpus operators against brute-force versions, round trips and odd rows. All texts are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlens.llm import decontamination, exact_dedup, html_blocks, kd_shards, licenses, main_text, near_dedup, pieces, toxicity, url_filter, warc, words
from supportlens.workspace import run_folder

DOCS = "doc_id long, text string, kept string, _id int"  # two columns that clash with names used inside
WORD = re.compile(words.WORD_PATTERN)
LOWER = str.maketrans(words.UPPER, words.LOWER)


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


ODD = [(1, None), (2, ""), (3, "  \n"), (4, "Ünïcode — ☃ WORDS\u00a0here"), (4, "Ünïcode — ☃ WORDS\u00a0here"), (None, "no id"), (5, "a"), (6, "long " * 30_000)]


def test_words_match_their_pattern_and_hash_alike():
    for _, text in ODD:
        found = [w.encode() for w in WORD.findall((text or "").translate(LOWER))]
        assert words.split_words((text or "").encode()) == found
        hashes = words.word_hashes((text or "").encode()).tolist()
        assert len(hashes) == len(found) and len(set(hashes)) == len(set(found))
    long = b"z" * 150_000
    assert words.word_hashes(b"a " + long + b" b").tolist() == [int(words.word_hashes(w)[0]) for w in (b"a", long, b"b")]


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.char_length(text).cast("string")])
def test_exact_copies_follow_the_rule_even_if_digests_clash(spark, digest):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a b c", "ab c", "a\tb\x0bc ", "abd", "x y", "\u00a0", "", None])) for i in range(60)] + ODD
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i if i is not None else 10**9, i))
    best = {k: min(v)[2] for k, v in groups.items()}
    got = exact_dedup.mark_copies(docs(spark, rows).repartition(5), digest=digest, salts=2).collect()
    assert Counter((r["id"], r["keep_id"], r["group_size"]) for r in got) == Counter(
        (i, best[k], len(groups[k])) for i, t in rows for k in [re.sub(r"[\x20\x09-\x0D]", "", t or "")]
    )
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "_id"] and kept.where("_id = 1").count() == len(groups)


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, n)) for i, n in enumerate([25, 10, 4, 1, 0, 12])] + [(7, None), (None, sentence(rng, 11)), (0, "again these words")]
    rows = [(i, sentence(rng, 40) + " " + " ".join((items[rng.randrange(len(items))][1] or "").split()[: rng.randrange(5, 25)]) + ". " + sentence(rng, 5)) for i in range(80)] + ODD
    windows = defaultdict(set)
    for item, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add("" if item is None else str(item))
    expected = []
    for i, text in rows:
        w, hit, ids = WORD.findall((text or "").translate(LOWER)), set(), set()
        for a in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[a : a + n]) in windows and a + n <= len(w):
                    hit.update(range(a, a + n))
                    ids |= windows[tuple(w[a : a + n])]
        expected.append((i, len(w), len(hit), ",".join(sorted(ids))))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):  # one block, and several
        found = decontamination.find_passages(docs(spark, rows), bench, block_bytes=block_bytes)
        got = found.select("doc_id", "n_words", decontamination.hit_words(), F.array_join("items", ",")).collect()
        assert Counter(map(tuple, got)) == Counter(expected)
    clean = decontamination.drop_contaminated(docs(spark, rows), bench)
    assert clean.columns == ["doc_id", "text", "kept", "_id"] and clean.count() == sum(not e[2] for e in expected)


def test_license_notices_tolerate_errors_and_count_exact_places(spark):
    text = "Under the MIT\nLicense, mit license. Apache Licens 2; gnu genral public license! Not summit license. CC BY-NC"
    found = licenses.find_notices(words.split_words(text.encode()))
    assert [(p["label"], p["first_word"], p["edits"]) for p in found] == [("mit", 2, 0), ("mit", 4, 0), ("apache", 6, 1), ("gpl", 9, 1), ("cc-by", 16, 0)]
    rng = random.Random(3)
    for _ in range(200):
        w = [rng.choice(["mit", "license", "apache", "cc", "by", "gnu", "general", "public", "x"]).encode() for _ in range(30)]
        exact = sorted((i, n.label) for n in licenses.NOTICES for k in [n.phrase.encode().split()] for i in range(30) if w[i : i + len(k)] == k)
        assert [(p["first_word"], p["label"]) for p in licenses.find_notices(w) if not p["edits"]] == exact
    assert licenses.scan_licenses(docs(spark, ODD)).where("size(notices) = 0").count() == len(ODD)


def test_shards_are_even_and_slots_gapless_despite_a_hot_value(spark):
    rng = random.Random(4)
    rows = [(i, "y" * rng.randrange(50, 150), "hot" if i % 3 else f"s{i % 17}") for i in range(3000)] + [(1, None, None)] * 300
    placed = kd_shards.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source", "doc_id"], shards=7).collect()
    assert Counter((r["id"], r["size"], r["text_crc32"]) for r in placed) == Counter((i, len(t or "") + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_tell_strings_with_a_common_start_apart(spark):
    rows = [(i, "y" * 100, f"source{i % 16}") for i in range(3200)]
    placed = kd_shards.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source"], shards=16).collect()
    assert len({(r["shard"], r["id"] % 16) for r in placed}) <= 16 * 3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("cells", [1 << 21, 0])
def test_banded_alignment_counts_word_edits(monkeypatch, cells):
    monkeypatch.setattr(near_dedup, "BAND_CELLS", cells)
    monkeypatch.setattr(near_dedup, "FIRST_BAND", 2)
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = (words.mix(rng.integers(0, 4, rng.integers(0, 14)).astype(np.uint64)) for _ in range(2))
        exact, most = edits(a.tolist(), b.tolist()), int(rng.integers(0, 12))
        found = near_dedup.word_edits(a, b, most)
        assert (found is None) == (exact > most) and (found is None or exact <= found <= most)
        assert near_dedup._edits_in_band(*sorted((a, b), key=len), 14, 14) == exact


def test_near_duplicates_find_edited_texts_and_leave_others(spark):
    rng = random.Random(6)
    rows, expected = list(ODD), {}
    for g in range(40):
        base = sentence(rng, rng.randrange(60, 300), 5000).split()
        for c in range(rng.randrange(1, 5)):
            copy = [w if rng.random() > 0.04 * (c > 0) else "edited" for w in base]
            rows.append((100 + 10 * g + c, " ".join(copy)))
            expected[100 + 10 * g + c] = 100 + 10 * g
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicates(docs(spark, rows)).collect()}
    assert {i: got[i] for i in expected} == expected
    assert [got[i] for i in (1, 2, 3, 4, 5, 6)] == [1, 1, 3, 4, 5, 6]
    kept = near_dedup.drop_near_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "_id"] and kept.where("_id = 1").count() == 40 + len(ODD) - 2


def test_near_duplicate_classes_match_all_pairs(spark):
    """Short, rather heavily edited texts, half of which begin with the same passage."""
    rng = random.Random(8)
    passage, rows = sentence(rng, 20, 5000), []
    for g in range(150):
        base = f"{passage if g % 2 else ''} {sentence(rng, rng.randrange(20, 60), 5000)}".split()
        rows += [(3 * g + c, " ".join("edited" if rng.random() < 0.05 * c else w for w in base)) for c in range(3)]
    hashed = [words.word_hashes(t.encode()) for _, t in rows]
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicates(docs(spark, rows)).collect()}
    links = [(i, j) for i in range(len(rows)) for j in range(i) if near_dedup.similar(hashed[i], hashed[j])]
    assert len(links) > 300 and sum(got[i] == got[j] for i, j in links) >= 0.99 * len(links)
    linked = {i for pair in links for i in pair}
    assert all(got[i] == i for i, _ in rows if i not in linked)


def test_near_duplicates_that_meet_only_in_a_common_passage(spark):
    """Pairs that differ in every fifth word outside a passage that all texts share."""
    rng = random.Random(10)
    passage, rows = sentence(rng, 45, 5000), []
    for g in range(400):
        own = sentence(rng, 15, 10**6).split()
        rows += [(2 * g + c, " ".join([passage, *(f"{w}{c}" if i % 5 == 2 else w for i, w in enumerate(own))])) for c in range(2)]
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicates(docs(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_unrelated_texts_with_null_or_equal_ids_all_stay(spark):
    rng = random.Random(11)
    texts = [sentence(rng, 80, 5000) for _ in range(6)]
    rows = list(zip([None, None, None, 7, 7, 8], texts, strict=True)) + [(None, f"{texts[0]} more"), (9, f"{texts[5]} more")]
    kept = [r["text"] for r in near_dedup.drop_near_duplicates(docs(spark, rows)).collect()]
    assert sorted(t.removesuffix(" more") for t in kept) == sorted(texts)


def test_fewer_links_join_the_same_texts(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(c, m) for m in range(400, 600) for c in rng.sample(range(400, 420), 9)]
    links = [(a, b) for a, b in links if a != b]
    fewer = [tuple(r) for r in near_dedup.fewer_links(spark.createDataFrame(links, "a long, b long")).collect()]

    def classes(pairs):
        of = {n: {n} for pair in pairs for n in pair}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for n in of[b]:
                    of[n] = of[a]
        return {frozenset(c) for c in of.values()}

    assert classes(fewer) == classes(links) and len(fewer) < len(links) / 3


def test_archives_give_back_every_page_and_report_faults(spark):
    pages = [(i, f"http://a.example/{i}\r\nx", f"<p>{'word ' * (i % 30)}</p>") for i in range(300)] + [(400, None, None), (401, "u", ""), (None, "v", "once")]
    path = run_folder(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    got = warc.read_archives(spark, path).collect()
    last = {}
    for i, _, h in pages:
        last[h or ""] = i
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    name = lambda i: f"urn:page:{'' if i is None else i}"
    assert Counter((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["error"]) for r in got) == Counter(
        (name(i), "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else name(last[h or ""]), len(h or ""), digest(h), None) for i, _, h in pages
    )
    sound = warc.record_bytes("urn:page:1", "u", b"body", warc.sha1_base32(b"body"), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(sound)["error"] is None and warc.parse_record(sound)["payload"] == b"body"
    for broken in (sound.replace(b"body", b"bodies"), sound.replace(b"body", b"BODY"), sound[:-1], sound.replace(b"WARC/1.1", b"HTTP/1.1"), sound.replace(b"WARC-Date", b"Date")):
        assert warc.parse_record(broken)["error"]


def test_url_rules_match_brute_force(spark):
    urls = ["http://Example.org/en/12?q", "https://www.example.org/en/2", "x.org/es/", "http://notexample.org/es/", "http://org/", "http://org", "a://b.com/de/://c.org/", "http://a.com/fr/1#x", "http://", None, "", "http://a.net/es/"] * 2
    got = url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, host string"), url_filter.rule_table(spark))
    assert got.columns == ["url", "host", "path", "rule", "verdict"]
    expected = []
    for u in urls:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, a) for a, h, p in url_filter.DEFAULT_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        expected.append((u, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_pieces_are_the_models_own_and_decode_exactly(spark, sf001):
    model = pieces.load_pieces()
    texts = ["Hello  world\n\tfoo x ", " lead", "", "x" * 5000, "日本語のテキスト" * 40 + " text ☃🎉", "   ", "The quick brown fox's lazy dog", "unbelievable" * 20, "a" * 70 + "é" * 70 + "-=" * 80]
    texts += [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect() if r["text"]]
    ids = [i.tolist() for i in pieces.encode_batch(model, texts)]
    assert ids == model._processor.encode(texts)
    marks = ["foo ▁ x ﬁ ", "▁▁"]  # characters that the model itself would change
    assert [model.decode(i.tolist()) for i in pieces.encode_batch(model, texts + marks)] == texts + marks
    coded = pieces.decode_texts(pieces.encode_texts(docs(spark, ODD), model), model)
    assert coded.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0 and coded.count() == len(ODD)


def test_long_words_are_cut_where_no_piece_reaches_over(monkeypatch):
    monkeypatch.setattr(pieces, "CELLS", 64 * 50)
    model, text = pieces.load_pieces(), " " + "日本語のテキスト☃unbelievable12" * 30
    parts = model.cut(text)
    assert "".join(parts) == text and len(parts) > 100
    assert np.frombuffer(model.split([text])[0], dtype=np.int32).tolist() == model._processor.encode(text[1:])


def test_toxicity_reaches_unseen_endings_and_spellings(spark):
    rng = random.Random(7)
    endings = "ing er ed ly ness ful est ish".split()
    make = lambda toxic, ends: sentence(rng, 60) + (f" grubl{rng.choice(ends)} vexok{rng.choice(ends)}" if toxic else "")
    model = toxicity.fit([make(i % 2, endings[:5]).encode() for i in range(600)], [i % 2 for i in range(600)])
    scores = model.score([make(i % 2, endings[5:]).encode() for i in range(100)], {})
    assert sum((s >= 0.5) == (i % 2 == 1) for i, s in enumerate(scores)) >= 97
    scored = toxicity.score_toxicity(docs(spark, ODD), model)
    assert scored.where("toxicity between 0 and 1").count() == len(ODD)
    assert scored.where("toxicity < 0.5 and trim(coalesce(text, '')) in ('', '\n')").count() == 3
    assert toxicity.fit([], []).score([b"x"], {})[0] < 0.01


def test_toxicity_is_fitted_on_one_text_an_id(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: (texts, labels))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    rows = [(i, f"text {i} {c}") for i in range(20) for c in range(5)]
    texts, found = toxicity.train(docs(spark, rows), labels)
    assert len(texts) == len({t.split()[1] for t in texts}) == len(found) > 10


def test_main_text_keeps_the_article_and_drops_the_rest(spark):
    text = "Words of the story that go on for a while"
    train = [f"<nav><a href=/>Home {i}</a></nav><article><h1>Title {i}</h1><p>{text} {i}</p><p>{text}</p></article><footer>Us {i}</footer>" for i in range(30)]
    model = main_text.fit(train)
    page = f"""<head><title>T</title><script>if (a<b) "</p>"</script></head><div class="cookie-notice">We use cookies</div><nav><ul><li><a href=x>Home</a></ul></nav>
    <main><h1>Fish &amp;  chips</h1><p>{text}<br>on<p>So <b>bo</b>ld</main><aside>More</aside><section class=comments><p>Nice post</p></section><form><label>Mail</label></form><footer>&copy; us</footer>"""
    assert main_text.main_texts(model, [page, None, "", "<br>"]) == [f"Fish & chips {text} on So bold", "", "", ""]
    pages = spark.createDataFrame([(1, page, "x"), (None, None, "y"), (1, page, "x")], "page_id long, html string, main_text string")
    assert sorted(len(r["main_text"]) for r in main_text.extract_main_text(pages, model).collect()) == [0, len(text) + 24, len(text) + 24]


def test_every_word_of_a_block_counts():
    block = main_text.Block("word " * 100 + "last", ("p",), 0)
    (found,) = main_text.block_features([block])[1]
    assert len(found) == 101 and found[-1] != found[0]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        kd_shards.kd_shards(none, ["doc_id"], shards=4),
        licenses.scan_licenses(none),
        decontamination.find_passages(none, bench),
        exact_dedup.mark_copies(none),
        exact_dedup.drop_copies(none),
        near_dedup.near_duplicates(none),
        near_dedup.drop_near_duplicates(none),
        toxicity.score_toxicity(none, toxicity.train(none, labels)),
        main_text.extract_main_text(none, main_text.train(none, "doc_id", "text"), "text"),
        pieces.encode_texts(none, pieces.load_pieces()),
    ):
        assert result.count() == 0


def test_word_histograms_never_rule_out_similar_texts():
    rng = random.Random(12)
    for _ in range(300):
        base = sentence(rng, rng.randrange(1, 400), rng.choice([5, 300, 5000])).split()
        other = [w if rng.random() > 0.25 else "edited" for w in base][: rng.randrange(len(base) * 3 // 4, len(base) + 1)]
        texts = [" ".join(t).encode() for t in (base, other)]
        a, b = map(words.word_hashes, texts)
        h = near_dedup.word_histograms(texts)
        plausible = near_dedup.may_be_similar(h[:1], h[1:], np.array([len(a)]), np.array([len(b)]), 0.8)[0]
        assert plausible or not near_dedup.similar(a, b)


def test_every_notice_is_found_with_any_single_error():
    for notice in licenses.NOTICES:
        if not notice.edits:
            continue
        for i in range(len(notice.phrase) + 1):
            for changed in (notice.phrase[:i] + "q" + notice.phrase[i:], notice.phrase[:i] + notice.phrase[i + 1 :], notice.phrase[:i] + "q" + notice.phrase[i + 1 :]):
                found = licenses.find_notices(f"by the {changed} 2".encode().split())
                assert any(p["label"] == notice.label and p["edits"] <= 1 for p in found), changed


def test_custom_and_empty_elements_hide_no_text():
    page = "<p>one</p><svg-icon></svg-icon><p>two<svg/></p><style-guide>three</style-guide><svg><text>no</text></svg><select-box>four</select-box><script>no</script>five"
    assert [b.text for b in html_blocks.page_blocks(page)] == ["one", "two", "three", "four", "five"]


def test_near_duplicates_share_a_rare_run():
    rng = np.random.default_rng(5)
    alike = 0
    for size in range(1, 400):
        a = words.word_hashes(" ".join(f"w{i}" for i in rng.integers(0, rng.integers(2, 60), size % 40 + 1)).encode())
        b = a
        for _ in range(int(rng.integers(0, len(a) // 4 + 1))):
            place = int(rng.integers(0, len(b) + 1))
            b = np.concatenate((b[:place], words.word_hashes(f"w{rng.integers(0, 60)}".encode())[: rng.integers(0, 2)], b[place + rng.integers(0, 2) :]))
        texts_with = rng.integers(0, 5, 64)
        for run, least in ((near_dedup.RUN_WORDS, 0.8), (near_dedup.RUN_WORDS, 0.75), (1, 0.5)):
            if near_dedup.similar(a, b, least):
                alike += 1
                assert len(np.intersect1d(near_dedup.rare_runs(a, run, texts_with, least), near_dedup.rare_runs(b, run, texts_with, least)))
    assert alike > 100


def test_texts_with_a_long_common_passage_are_compared_once(spark, monkeypatch):
    """The passage alone makes some of these texts near-duplicates, and they share hundreds of runs."""
    monkeypatch.setattr(near_dedup, "FEW", 4)
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng = random.Random(13)
    passage = sentence(rng, 200, 5000)
    rows = [(i, f"{sentence(rng, rng.randrange(20, 90), 10**6)} {passage}") for i in range(60)]
    hashed, expected = [words.word_hashes(t.encode()) for _, t in rows], list(range(60))
    for i in range(60):
        for j in range(i):
            if near_dedup.similar(hashed[i], hashed[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert 1 < len(set(expected)) < 60
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicates(docs(spark, rows)).collect()}
    assert [got[i] for i in range(60)] == expected

    texts = docs(spark, rows).select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("id"), "text")
    named = texts.join(near_dedup.sketched_texts(texts).select("id", "name"), "id").checkpoint()
    places = near_dedup.rare_places(named, 0.8).checkpoint()
    alone = named.select("name", F.col("id").alias("component"))
    crowded = near_dedup.crowded_places(near_dedup.meetings(places, alone))
    assert places.groupBy("place").count().where("count > 4").agg(F.sum("count")).first()[0] > 1000 and crowded.count() <= 120
    apart = near_dedup.links_in_blocks(crowded, named, 0.8)
    assert near_dedup.connected_components(apart, "a", "b").count() == sum(expected.count(c) > 1 and 1 for c in expected)


def test_texts_of_one_passage_meet_in_few_places(spark):
    """Each text has a few words of its own and as many runs of the passage as its length adds, so hardly two places have the same texts."""
    rng = random.Random(14)
    passage = sentence(rng, 200, 5000)
    rows = [(i, f"{sentence(rng, i + 1, 10**6)} {passage}") for i in range(40)]
    texts = docs(spark, rows).select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("id"), "text")
    named = texts.join(near_dedup.sketched_texts(texts).select("id", "name"), "id").checkpoint()
    places = near_dedup.rare_places(named, 0.8).checkpoint()
    met = near_dedup.meetings(places, named.select("name", F.col("id").alias("component")))

    def pairs(rows):
        return {tuple(p) for p in rows.alias("a").join(rows.alias("b"), "place").where("a.name < b.name").select("a.name", "b.name").distinct().collect()}

    assert pairs(met) == pairs(places) and len(pairs(places)) > 500
    assert places.count() > 2000 and met.count() <= 200
