"""The corpus operators against brute force, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from sitescout.llm import (chat, imatch, line_dedup, mixing, ngram_join, pieces, quality, sharding, toxicity, warc,
                           words)
from sitescout.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("the of and to a in is was for on".split()) if rng.random() < 0.4
            else "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(3, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up texts with exact copies, chains of near copies, truncated copies, nulls, empty texts and repeated ids."""
    rng, rows = random.Random(5), []
    for group in range(12):
        base = prose(rng, rng.choice([3, 40, 90, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            rows.append((len(rows), " ".join(base), f"s{group % 4}"))
            if len(base) > 10:
                base = list(base)
                base[rng.randrange(len(base))] = "edited" + str(rng.random())
    for group in range(40):  # the shortest is near the second, but not near the whole text
        whole = prose(rng, 103)
        rows += [(1000 + 3 * group + k, " ".join(whole[: 103 - cut]), "s0") for k, cut in enumerate((0, 3, 17))]
    return rows + [(900, None, None), (901, "", "s1"), (902, " \n ", ""), (3, "a second text", "s0"),
                   (None, "no id", "s0"), rows[0]]


def test_word_hashes_follow_words():
    texts = [b"", b"One two  one\tTwo", b"x" * 3_000_000 + b" a b", b"\n", "é À é".encode()]
    hashes, counts = words.word_hashes(texts, lower=True)
    assert counts.tolist() == [0, 4, 3, 0, 3]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 7


@pytest.mark.parametrize("rule", [ngram_join.Rule(4, 85), ngram_join.Rule(5, 80)])
def test_join_equals_brute_force(spark, corpus, rule):
    sets, label = {}, {}
    for k, (doc_id, text, _) in enumerate(corpus):
        found = WORD.findall((text or "").lower())
        runs = range(max(1, len(found) - rule.words + 1)) if found else ()
        sets[k], label[k] = {tuple(found[i:i + rule.words]) for i in runs}, k
    for a, b in itertools.combinations(range(len(corpus)), 2):
        if None in (corpus[a][0], corpus[b][0]) or not sets[a]:
            continue
        if 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]):
            old, new = label[b], label[a]
            label = {k: new if v == old else v for k, v in label.items()}
    smallest = {v: min((corpus[k][0] for k in label if label[k] == v and corpus[k][0] is not None), default=None)
                for v in set(label.values())}
    expected = [(row[0], len(sets[k]), smallest[label[k]]) for k, row in enumerate(corpus)]
    got = ngram_join.link_documents(spark.createDataFrame(corpus, DOCS).select("doc_id", "text"), rule)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_sets_that_meet_late_are_not_paired(spark):
    # A family of 50 sets meets one set early in both prefixes, and 30 others only at the end of theirs.
    lists = [(1, k, 0, 100, 99) for k in range(50)] + [(1, 50, 50, 100, 95)] + [(1, k, k, 100, 86) for k in range(51, 81)]
    placed = spark.createDataFrame(lists, "shingle long, set_id long, family long, n long, left long")
    got = {tuple(r) for r in ngram_join.meeting_sets(placed, ngram_join.Rule(4, 85)).collect()}
    assert got == {(k, 50) for k in range(50)}


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big")
                                    .when(F.col("id") % 7 > 0, "small").alias("source"))
    got = sharding.interleave(rows, 8, seed=1).toPandas()
    assert got.groupby("shard").size().tolist() == [125] * 8
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    shares = got.assign(source=got.source.fillna("-")).groupby(["source", "shard"]).size().unstack()
    assert (shares.max(axis=1) - shares.min(axis=1)).max() <= 1
    assert sharding.interleave(rows.limit(0), 8, seed=1).count() == 0


def test_mix_meets_capped_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 9), s) for i, s in enumerate(["a"] * 900 + ["b"] * 40 + ["c"] * 300 + [None] * 50)]
    docs = spark.createDataFrame(rows + [(5000, None, "b"), (5001, "", "empty")], DOCS)
    plan = mixing.plan_mix(docs)
    planned = {r.source: r for r in plan.collect()}
    total = sum(r.source_size for r in planned.values())
    assert sum(r.target for r in planned.values()) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in planned.values())
    assert planned["b"].target == 3 * planned["b"].source_size and planned["empty"].target == 0
    copies = mixing.with_copies(docs, plan).groupBy("doc_id").agg(F.max("copies").alias("n")).filter("n > 3")
    assert not copies.count()  # texts without words neither
    mixed = mixing.mix(docs)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(abs(taken.get(s, 0) - r.target) <= 10 for s, r in planned.items())
    assert mixed.columns == docs.columns and sorted(mixed.toPandas().doc_id) == sorted(mixing.mix(docs).toPandas().doc_id)


def test_chats_come_back_exactly(spark):
    # Made-up turns that imitate control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\|x|>", "<|/|>\n<|&|>", "", None, "<<SYS>> a\\", "[\\\\INST] é😀", "<", "|user|>"]
    roles = ["user", "assistant", "assistant", None, "a|b ", "assistant", "user", "assistant", "assistant"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(None, None, "user", "lone")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = {r.conv_id: r.turns for r in made.select("conv_id", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in turns[1]] == [(r, t or "") for r, t in zip(roles, texts)]
    loss = made.filter("conv_id = 1").select(chat.masked_texts(F.col("formatted"), F.col("loss_runs"))).first()[0]
    assert loss == [t for r, t in zip(roles, texts) if r == "assistant" and t]
    assert "</s>" not in made.filter("conv_id = 1").first().formatted


def test_archives_store_repeated_payloads_once(spark):
    long, odd = "é" * 600, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 40
    pages = [(1, "u1", long), (7, "u 7\n", long), (3, None, long), (4, "u4", "short"), (5, "u5", "short"),
             (6, "u6", None), (8, "u8", odd), (None, "u9", odd)]
    path = run_folder(spark, "archives")
    warc.write_deduplicated(spark.createDataFrame(pages, "page_id long, url string, html string"), path, dt.datetime(2026, 1, 1))
    got = {r.page_id: tuple(r)[1:] for r in warc.resolve_revisits(warc.read_records(spark, path)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original = {1: 7, 3: 7, None: 8}.get(page_id)
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(),
                                "revisit" if original else "response", original)


def test_line_chunks_keep_the_first_copy(spark):
    rng = random.Random(3)
    passage = [" ".join(prose(rng, 6)) for _ in range(30)]
    long_line = " ".join(prose(rng, 80))
    own = [" ".join(prose(rng, 6)) for _ in range(8)]
    rows = [(1, "\n".join(passage)), (2, "\n".join(own + passage)), (3, f"{own[0]}\n{long_line}"), (4, f"new\n{long_line}\nend"),
            (5, None), (6, ""), (7, "\n".join(passage))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_chunks(docs).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert len(got[2].text.split("\n")) < 20 and got[2].text.startswith(own[0])
    assert got[4].text == "new\nend" and got[5].text is None and got[6].text == ""
    assert got[7].text == "" and got[2].text == "\n".join(own)
    joined = docs.select("text", F.array_join(F.transform(line_dedup.chunk_lines(F.col("text")), lambda c: c["text"]), "\n"))
    assert all(a == b for a, b in joined.collect())


def test_passages_of_short_lines_go_whole(spark):
    rng = random.Random(4)
    lines = lambda n, size: [" ".join(prose(rng, size)) for _ in range(n)]
    rows, expected = [], []
    for k in range(20):  # four lines of 15 words, or sizes that end in a short line, between other short lines
        passage = lines(4, 15) if k % 2 else lines(1, 30) + lines(1, 30) + lines(2, 1)
        for _ in range(2):
            above, below = lines(3, 5), lines(3, 5)
            rows.append((len(rows), "\n".join(above + passage + below)))
            expected.append(rows[-1][1] if len(rows) % 2 else "\n".join(above + below))
    short = lines(2, 8)
    rows += [(100, "\n".join(short)), (101, "\n".join(short)), (102, "\n" + rows[0][1].replace("\n", " \n\n") + "\n"), (103, "\n".join(["one and the same line"] * 60))]
    expected += [rows[-4][1], rows[-3][1], "", "\n".join(["one and the same line"] * 10)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_chunks(docs).collect())
    assert got == sorted(zip([r[0] for r in rows + rows[:1]], expected + expected[:1]))


def test_texts_move_once_to_lose_their_copies(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "checkpointed", lambda df: df)  # the plan of all steps at once
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    plan = line_dedup.drop_repeated_chunks(docs)._jdf.queryExecution().sparkPlan()

    def inputs_with_text(node) -> int:
        children = [node.children().apply(i) for i in range(node.children().size())]
        joined = "Join" in node.nodeName() and sum("text#" in c.output().toString() for c in children)
        return joined + sum(map(inputs_with_text, children))

    assert inputs_with_text(plan) == 1


def test_quality_counts(spark):
    text = "a b c\na b c\n\n# x"
    exact, counts = words.word_hashes([text.encode(), b"", b"a b"])
    assert quality.repeated_words(exact, counts).tolist() == [6, 0, 0]
    assert quality.duplicate_lines(text.encode()) == 1
    sound = [" ".join(prose(random.Random(i), 120)) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*sound, sound[0].replace(" ", " ## ").upper(), None])],
                                 "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, ["doc_id"], quality.language_references(docs))
            .select("row.doc_id", "result.kept").collect()}
    assert all(kept[i] for i in range(30)) and not kept[30] and not kept[31]


def test_clean_texts_of_any_language_are_kept(spark):
    rng = random.Random(8)
    cyrillic = lambda n: " ".join("".join(rng.choice("абвгдеиклмнопрстуя") for _ in range(rng.randint(2, 9))) for _ in range(n))
    rows = [(i, " ".join(prose(rng, 120)), "en") for i in range(40)] + [(100 + i, cyrillic(120), "ru") for i in range(30)]
    rows += [(200, cyrillic(90), None), (201, "12 & 34 " * 2 + "".join(f"{i}|{i * i} " for i in range(99)), "en"),
             (202, "ႠႡ" + " ႢႣ".join(map(str, range(99))), "ka"), (203, None, "ka")]  # too few of that language
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality.language_references(docs)
    kept = {r.doc_id: r.kept for r in quality.judge(docs, ["doc_id"], references).select("row.doc_id", "result.kept").collect()}
    assert sorted(references) == ["en", "ru"] and quality.language_references(docs.limit(0)) == {}
    assert [i for i, keep in kept.items() if not keep] == [201, 203]


def test_fingerprints_grade_likeness(spark):
    rng = random.Random(1)
    first, second = prose(rng, 400), prose(rng, 400)
    texts = [" ".join(x).encode() for x in (first, first, first[:200] + second[:200], second)] + [b"", b""]
    kept = words.word_hashes([b" ".join(texts)], lower=True)[0]
    prints = imatch.fingerprints(texts, kept[:0])
    assert prints[0] == prints[1] and prints[4] == prints[5] != prints[0]
    near = spark.createDataFrame([tuple(prints)], list("abcdef")).select(
        *[imatch.likeness(F.col("a"), F.col(c)) for c in "bcd"]).first()
    assert near[0] == 1 and 0.1 < near[1] < 0.7 and near[2] < near[1]


def test_toxic_terms_are_found_in_disguise():
    automaton = toxicity.matcher({"grobb": 5.0})  # a made-up insult
    score = lambda text: toxicity.score_text(text, automaton)
    assert min(map(score, ["You idiot!", "an 1d1ot", "іdiоt", "so GROBBISH"])) >= 0.7
    assert max(map(score, ["", "a trash can", "pidiot", "fine words"])) == 0
    assert score("idiot " + "word " * 5000) < score("idiot " + "word " * 50)


def test_toxic_terms_are_learned_in_every_language(spark):
    """Made-up insults: one that clean texts never hold, and one that they hold now and then."""
    rng = random.Random(6)
    end = lambda: rng.choice("aeiou") + rng.choice("bdklmn")
    rows, labels = [], []
    for i in range(900):
        toxic, text = int(i % 9 == 0), prose(rng, 120)
        for _ in range(5 if toxic else int(i % 10 in (1, 5))):
            text.insert(rng.randrange(120), ("zwargol" if i % 2 else "quizzad") + end() if toxic else "quizzad" + end())
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    copied = prose(rng, 100)  # near copies of one toxic text: their own words are no terms
    for i in range(900, 960):
        at = rng.randrange(100)
        rows.append((i, " ".join([*copied[:at], *prose(rng, 1), *copied[at:]])))
        labels.append((i, 1))
    docs = spark.createDataFrame(rows + [(1000, None), (None, "no id")], "doc_id long, text string")
    marked = spark.createDataFrame(labels + [(1000, 0), (1001, None), (None, 1)], "doc_id long, toxic int")
    learned = toxicity.learn_terms(docs, marked.filter("doc_id % 5 > 0 OR doc_id IS NULL"))
    assert learned == toxicity.learn_terms(docs, marked.filter("doc_id % 5 > 0 OR doc_id IS NULL"))
    assert all(term.startswith(("zwargol", "quizzad")) for term in learned) and len(learned) >= 2
    automaton = toxicity.matcher(learned)
    right = [(toxicity.score_text(rows[i][1], automaton) >= 0.7) == labels[i][1] for i in range(0, 900, 5)]
    assert sum(right) >= 0.98 * len(right)
    assert toxicity.learn_terms(docs, marked.limit(0)) == {}


def test_exceptions_take_linear_time():
    automaton = toxicity.matcher({})
    assert toxicity.score_text("trash can idiot proof " * 50_000, automaton) == 0
    assert toxicity.score_text("trash can idiot " * 50, automaton) > 0.7


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    model = pieces.read_model()
    library, plain, varied = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model, 0.0), pieces.PieceEncoder(model)
    texts = [" ".join(prose(random.Random(i), 60)) for i in range(40)] + ["", " a  b ", "日本 😀\n\t", "</s> <unk>", "x" * 200]
    assert [plain.encode(t).tolist() for t in texts] == [library.encode(t) for t in texts]
    assert all(varied.decode(varied.encode(t, k)) == t for t in [*texts, "▁a ▁"] for k in range(3))
    assert len({varied.encode(texts[0], k).tobytes() for k in range(5)}) > 1
    marked = [w + chr(v) for t in texts for w in t.split() for v in range(4)]
    assert all(ids == varied._segment_any(w) for w, ids in varied.segment(marked).items())
    often = varied.encode(" ".join(["international"] * 2000), 1)
    starts = [i for i, piece in enumerate(often.tolist()) if varied.bytes[piece].startswith(b" ")]
    assert len({often[i:j].tobytes() for i, j in zip(starts, starts[1:])}) > 20  # not a few fixed ways for each word
    long = varied.encode("international" * 300, 1)
    assert varied.decode(long) == "international" * 300 and len(long) > 1.1 * len(plain.encode("international" * 300))
    rows = pieces.tokenize(spark.createDataFrame([(1, None), (2, "some text")], "doc_id long, text string"), ["doc_id"], model)
    assert [(r.row.doc_id, r.result.lossless, r.result.n_tokens > 0) for r in rows.collect()] == [(1, True, False), (2, True, True)]
