"""Conversation trees, token alignment and personal data against brute-force versions. All texts and numbers are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from supportlens.llm import conversation_tree, personal_data, running, token_alignment

TURNS = "conv_id long, turn int, role string, text string, depth string"  # depth clashes with a name used inside


def turns(spark, conversations):
    rows = [(c, i, role, text, "x") for c, said in conversations for i, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def brute_tree(conversations):
    nodes, ends, kids = defaultdict(list), defaultdict(list), defaultdict(int)
    for c, said in conversations:
        said = tuple((r or "", t or "") for r, t in said)
        for d in range(len(said) + 1):
            nodes[said[:d]].append(c)
        ends[said].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for n in sorted(nodes, key=len, reverse=True):
        leaves[n] = leaves[n] or 1
        if n:
            saved[n] += (len(nodes[n]) - 1) * len(n[-1][1])
            kids[n[:-1]] += 1
            leaves[n[:-1]] += leaves[n]
            saved[n[:-1]] += saved[n]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), kids[n], leaves[n], saved[n], digest(ends[n])) for n, m in nodes.items()}


def test_conversation_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "IDS_JOINED", 7)
    monkeypatch.setattr(conversation_tree, "BUSY_NODES", 20)
    rng = random.Random(2)
    said = [("user", "hi"), ("assistant", "hello there"), (None, None), ("user", ""), ("user", "é☃")]
    some = [(c, [rng.choice(said[: 1 + d]) for d in range(rng.randrange(6))] or [said[0]]) for c in range(300)]
    some += [(c, [("user", f"line {i}") for i in range(40 + c % 3)]) for c in range(300, 330)]  # long chains that many share
    tree = conversation_tree.conversation_tree(turns(spark, some), spark.createDataFrame([(7,), (9000,), (9001,), (None,)], "conv_id long"))
    assert {tuple(r) for r in tree.collect()} == brute_tree([*some, (9000, []), (9001, [])])
    assert conversation_tree.conversation_tree(turns(spark, [])).count() == 0


@pytest.fixture
def small_parts(spark):
    """Shuffles keep all their partitions, however small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_very_long_conversation_is_cut_and_put_together(spark, small_parts):
    rows = spark.range(3_000).select(F.lit(1).alias("conv_id"), "id", (F.col("id") % 7).alias("v"))
    ranged = running.in_ranges(rows, "conv_id", ["id"])
    assert ranged.select("_range").distinct().count() > 4
    summed = running.with_running(ranged, "conv_id", ["id"], {"n": F.lit(1), "s": F.col("v")})
    assert summed.where((F.col("n") != F.col("id") + 1) | (F.col("id") == 2_999) & (F.col("s") != sum(i % 7 for i in range(3_000)))).count() == 0
    chat = rows.select("conv_id", F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("v").cast("string").alias("text"))
    tree = conversation_tree.conversation_tree(chat)
    assert tuple(tree.agg(F.count("*"), F.max("depth"), F.max("n_leaves"), F.max("n_children")).first()) == (3_001, 3_000, 1, 1)


def test_long_beginnings_of_several_conversations(spark):
    same = [("user", f"line {i}") for i in range(700)]
    some = [(1, same), (2, same), (3, same[:400]), (4, [*same[:500], ("user", "other")]), (5, [*same[:500], ("user", "other"), ("user", "last")])]
    assert {tuple(r) for r in conversation_tree.conversation_tree(turns(spark, some)).collect()} == brute_tree(some)


def test_turns_of_one_conversation_need_no_further_rounds(spark):
    """However long conversations go on after what they share, the tree takes as many jobs that write a checkpoint."""

    def rounds(length):
        some = [(c, [("user", "hi"), *[("user", f"{c} {i}") for i in range(length)]]) for c in range(4)]
        frame, written = type(spark.range(1)), []
        with pytest.MonkeyPatch.context() as patch:
            write = frame.checkpoint
            patch.setattr(frame, "checkpoint", lambda self, *a: written.append(1) or write(self, *a))
            tree = conversation_tree.conversation_tree(turns(spark, some))
        assert {tuple(r) for r in tree.collect()} == brute_tree(some)
        return len(written)

    assert rounds(1) == rounds(300)


def brute_alignment(pair, rows):
    """Links and groups of each text, found token by token."""
    found, texts_with = [], Counter()
    for i, text in rows:
        a, b = (pair.first.encode_ordinary(" " + text), pair.second.encode(text)) if text else ([], [])
        ends = [[sum(len(table[t]) for t in ids[: n + 1]) for n in range(len(ids))] for table, ids in ((pair.first_bytes, a), (pair.second_bytes, b))]
        if b"".join(pair.second_bytes[t] for t in b) != (" " + text if text else "").encode():
            a = b = []
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])) if a else []:
            groups.append([[t for t, e in zip(ids, es, strict=True) if last < e <= cut] for ids, es in zip((a, b), ends, strict=True)])
            last = cut
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        texts_with.update(links.keys())
        found.append((i, len(a), len(b), groups, links))
    best = {a: max(n for (x, _), n in texts_with.items() if x == a) for a, _ in texts_with}
    written = lambda groups: ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
    return Counter(
        (i, a, b, len(g), sum(k.values()), sum(n for p, n in k.items() if texts_with[p] == best[p[0]]), sum(n * texts_with[p] for p, n in k.items()), hashlib.sha256(written(g).encode()).hexdigest() if g else "")
        for i, a, b, g, k in found
    ), {(a, b): (n, n == best[a]) for (a, b), n in texts_with.items()}


@pytest.mark.parametrize("common", [1 << 16, 3])
def test_token_alignment_matches_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rng = random.Random(3)
    bits = ["unbeliev", "able ", "x", "yx ", "  ", "\n", "naïve ", "☃", "日本", " 1234", "<s>", "<|endoftext|>", "The committee ", "'s"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(20)))) for i in range(80)] + [(1, None), (None, "a"), (None, "a"), (5, "ﬁne ▁")]
    pair = token_alignment.load_pair()
    texts, pairs = token_alignment.align_tokenizers(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int").repartition(3), pair)
    expected, links = brute_alignment(pair, rows)
    assert Counter(map(tuple, texts.collect())) == expected
    assert {(r["a"], r["b"]): (r["texts"], r["best"]) for r in pairs.collect()} == links
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), pair)[0].count() == 0


def test_byte_pairs_equal_those_of_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_PAIR_FILE))
    library.encode_special_tokens = True
    pair = token_alignment.load_pair()
    for text in (" Hello  world\n\t ☃ naïve don't <|endoftext|>", " " * 50, "x" * 3000, "١٢ 日本語のテキスト"):
        assert pair.first.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids


def patterns_spans(text):
    """The four patterns as plain regular expressions."""
    out = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[ -]", "", m[0])][::-1]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            out.append((*m.span(), 2))
    out += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out)


def test_personal_data_patterns_match_plain_expressions():
    rng = random.Random(4)
    bits = ["1", "23", "255", "4111111111111111", ".", "@", "a", "b.c", "+", "-", " ", "(", ")", "%", "٣", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randrange(25)))
        assert personal_data.exact_spans(text) == patterns_spans(text)


def made_up_texts(rng, n):
    """Texts with one number of a kind each, and other numbers."""
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    for _ in range(n):
        phone = f"+{digits(2)} ({digits(3)}) {digits(3)}-{digits(4)}"
        yield f"Room {digits(2)} in {digits(4)}, {rng.choice(['call', 'phone'])} {phone} today", phone


def test_repeated_parts_of_a_number_are_found_through_skip_links(spark):
    rng = random.Random(5)
    field = personal_data.fit([text for text, _ in made_up_texts(rng, 300)])
    cut = personal_data.SkipChainField(field.own, field.pairs * 0)
    found = {"with": 0, "without": 0, "wrong": 0}
    for text, phone in made_up_texts(rng, 100):
        again = f"{text}. Years later it was {phone[-8:]} again, not {rng.randrange(1000, 9999)}."
        place = again.rindex(phone[-8:])
        for name, model in (("with", field), ("without", cut)):
            ((exact, added),) = personal_data.find_spans(model, [again])
            assert exact == patterns_spans(again)
            found[name] += (place, place + 8, 3) in added
        found["wrong"] += len([s for s in personal_data.find_spans(field, [again])[0][1] if s[0] != place])
    assert found["with"] >= 90 and found["with"] >= found["without"] and found["wrong"] <= 10
    odd = [(1, None), (2, ""), (2, ""), (None, "a@b.c"), (3, "1" * 100_000 + " @ +"), (4, "no data")]
    got = personal_data.scan_personal_data(spark.createDataFrame([(*r, "x") for r in odd], "doc_id long, text string, spans string"), field)
    assert Counter((r["id"], r["n_email"], r["exact_spans"]) for r in got.collect()) == Counter((i, t == "a@b.c", "email:0:5" if t == "a@b.c" else "") for i, t in odd)
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.scan_personal_data(nothing, personal_data.train(nothing)).count() == 0
