"""Document operators on small tables: brute-force versions, round trips and odd rows."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from queuecast.llm import chat, decontaminate, jobs, linededup, pieces, pii, sharding, simhash, toxicity

SCHEMA = "doc_id bigint, text string, node string, component string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, n) for n in (30, 60, 90, 5, 200)]
    near = [t + " end" for t in base]
    return [None, "", "  \n ", "x", "日本語 ▁ é", *base, *near, base[0], base[0], words(rng, 4000), "Ab cd EF\nab CD ef"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "n", "c") for i, t in enumerate(texts)], SCHEMA)


def test_best_fit_fills_the_tightest_bin():
    assert sharding.pack_sizes([(6, 1), (5, 1), (4, 1), (3, 1)], 10) == [(6, 1, 0), (5, 1, 1), (4, 1, 0), (3, 1, 1)]
    runs = sharding.balance([(1, 100), (10, 10)], 4)
    loads = [sum(s * n for s, n, b in runs if b == k) for k in range(4)]
    assert loads == [50] * 4


def test_shards_keep_equal_texts_together(docs, texts):
    rows = {r.doc_id: r for r in sharding.shard_by_size(docs, 3).collect()}
    assert len(rows) == len(texts)
    shard = {}
    for i, text in enumerate(texts):
        assert rows[i].size == len((text or "").encode()) + 16
        assert shard.setdefault(text or "", rows[i].shard) == rows[i].shard
    for k in range(3):
        slots = sorted(r.slot for r in rows.values() if r.shard == k)
        assert slots == list(range(len(slots)))


def test_pieces_restore_every_text(docs, texts):
    coded = jobs.encode_text(docs)
    model = pieces.load_pieces(jobs.piece_file())
    got = {r.doc_id: r for r in coded.withColumn("back", pieces.decode_pieces(coded["pieces"], model)).collect()}
    assert [got[i].back for i in range(len(texts))] == texts
    assert got[0].pieces is None and got[0].n_pieces == 0 and got[1].pieces == []


def test_long_texts_are_encoded_in_stretches(spark, docs, texts, monkeypatch):
    model = pieces.load_pieces(jobs.piece_file())
    whole = model.encode(pa.array(texts)).to_pylist()
    monkeypatch.setattr(pieces, "SLICE", 100)
    assert [ids for _, part in pieces._encoded(pa.array(texts), model) for ids in part.to_pylist()] == whole
    checked = docs.select("doc_id", pieces.encode_and_restore(docs["text"], model).alias("c")).collect()
    assert {r.doc_id: r.c.pieces for r in checked} == dict(enumerate(whole)) and all(r.c.restored for r in checked)


def test_segmentation_has_the_best_score():
    vocabulary = {" ": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.1, " ab": -3.3, "aba": -4.0}
    names = [*vocabulary, *(None for _ in range(256))]
    model = pieces.PieceModel([n and n.encode() for n in names], [vocabulary.get(n, 0.0) for n in names], list(range(7, 263)))

    def best(text):
        if not text:
            return 0.0
        return max(score + best(text[len(piece) :]) for piece, score in vocabulary.items() if text.startswith(piece))

    rng = random.Random(1)
    samples = ["".join(rng.choices("ab ", k=rng.randint(1, 12))) for _ in range(60)]
    for text, ids in zip(samples, model.encode(pa.array(samples)).to_pylist()):
        assert sum(model.scores[i] for i in ids) == pytest.approx(best(" " + text))


def test_benchmark_windows_against_brute_force():
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices("a b cc dd".split(), k=n))) for k, n in enumerate((3, 12, 15, 1, 10))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    benchmark = decontaminate.Benchmark(items, 4)
    samples = [" ".join(rng.choices("A b, cc dd e".split(), k=n)) for n in (0, 1, 5, 80, 400)]
    for text, got in zip(samples, benchmark.overlaps(samples)):
        found, hit = set(), set()
        for item, passage in items:
            passage = split(passage)
            for start in range(max(1, len(passage) - 3)):
                window = passage[start : start + 4]
                for at in range(len(split(text)) - len(window) + 1):
                    if split(text)[at : at + len(window)] == window:
                        found.add(item)
                        hit |= set(range(at, at + len(window)))
        assert got["items"] == sorted(found)
        assert {w for s in got["spans"] for w in range(s["start"], s["end"])} == hit


def test_benchmark_in_several_passes_equals_one(spark, monkeypatch):
    rng = random.Random(7)
    items = [(k, words(rng, 25)) for k in range(12)] + [(20, None)]
    texts = [f"{words(rng, 20)} {rng.choice(items[:12])[1]} {words(rng, 3)} {rng.choice(items[:12])[1]}" for _ in range(15)] + [None, "", words(rng, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    once = sorted(map(tuple, decontaminate.benchmark_overlap(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 700)
    assert sorted(map(tuple, decontaminate.benchmark_overlap(docs, benchmark).collect())) == once
    assert sum(r[5] for r in once) == 15


def test_simhash_groups_against_all_pairs(spark, docs, texts):
    rows = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {}
    for i, text in enumerate(texts):
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        grams = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint == f"{prints[i]:016x}"
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in rows.items()} == group


def test_first_of_similar_lines_stays(spark):
    line = words(random.Random(2), 60)
    rows = [(1, f"{line}\n\nown text"), (2, f"{line} more\nanother thing here"), (3, None), (4, line.upper()), (5, "")]
    got = dict(linededup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == {1: rows[0][1], 2: "another thing here", 3: None, 4: "", 5: ""}


def test_short_lines_with_one_changed_letter_are_similar(spark):
    rng = random.Random(8)
    lines = [words(rng, 14) for _ in range(40)]
    near = [f"{line[:30]}#{line[31:]}" for line in lines]
    got = linededup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines + near)), "doc_id bigint, text string"))
    sets = [({a[i : i + 5] for i in range(len(a) - 4)}, {b[i : i + 5] for i in range(len(b) - 4)}) for a, b in zip(lines, near)]
    similar = {40 + k for k, (a, b) in enumerate(sets) if len(a & b) >= linededup.SIMILARITY * len(a | b)}
    gone = {r.doc_id for r in got.collect() if not r.text}
    assert len(similar) >= 35 and gone <= similar and len(gone) >= 0.9 * len(similar)


def test_keys_of_a_line_are_the_next_hashes_from_every_starting_point(spark):
    """Lines with none, few and many marked places, one of them beyond ASCII."""
    texts = ["xyz", "a short one", "one more line of some length, with 12 digits and ümlauts in it", "ab" * 40]
    lines = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    got = {(r.node, r.bucket) for r in linededup._bands(lines).collect()}
    wanted = []
    for r in lines.select("node", linededup.signature(F.col("line")).alias("hashes")).collect():
        hashes = sorted(r.hashes)
        for k in range(linededup.BANDS if hashes else 0):
            after = [h for h in hashes if h >= (k << 32) // linededup.BANDS - (1 << 31)]
            wanted.append((r.node, k, (after + hashes[:linededup.BAND])[:linededup.BAND]))
    keys = spark.createDataFrame(wanted, "node long, k int, hashes array<int>").select("node", F.xxhash64("k", "hashes")).collect()
    bare = spark.range(1).select(F.xxhash64(F.lit("xyz"))).first()[0]
    assert got == {tuple(r) for r in keys} | {(0, bare)}


def test_extra_columns_and_many_repeated_lines(spark):
    """A document of very many equal lines, and columns with names that could be used inside."""
    names = "doc_id text dropped _version node id version doc parts gone kept first n line".split()
    rows = [(1, "same\n" * 100_000 + "end", *"abcdefghijkl"), (2, "x\nSAME\ny", *"abcdefghijkl"), (None, None, *[None] * 12)]
    got = linededup.drop_repeated_lines(spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names)))
    assert got.columns == names
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {1: ("same\nend", *rows[0][2:]), 2: ("x\ny", *rows[1][2:]), None: (None,) * 13}


def test_lines_that_differ_late_in_a_word_stay(spark):
    rows = [(1, "bundesverfassungsgericht"), (2, "bundesverfassungsbeschwerde"), (3, "acgtacgtacgtaaaaaaaaccc"), (4, "acgtacgtacgtggggtttt"),
            (5, "abc"), (6, "abd"), (7, "ABC")]
    got = dict(linededup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == dict(rows) | {7: ""}


def test_similar_lines_in_a_large_bucket_against_all_pairs(spark, monkeypatch):
    """Lines that share a passage, some of them near copies of another; far more than a bucket has leaders."""
    monkeypatch.setattr(linededup, "PAIRED", 8)
    rng = random.Random(5)
    passage, lines = words(rng, 40), []
    for _ in range(60):
        own = words(rng, 25).split()
        lines.append(" ".join([passage, *own]))
        if rng.random() < 0.4:
            lines.append(" ".join([passage, *own[:-2], "changed"]))
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    first = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= linededup.SIMILARITY * len(a | b):
                first = [min(first[i], first[j]) if f in (first[i], first[j]) else f for f in first]
    want = {i: line if first[i] == i else "" for i, line in enumerate(lines)}
    got = linededup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string"))
    assert 60 <= sum(map(bool, want.values())) < len(lines)
    assert dict(got.collect()) == want


def test_swapping_identity_terms_hardly_changes_a_score():
    """Made-up labels: every text about "women" is toxic, so only the penalty keeps the word neutral."""
    examples = [([0, 2], [1, 2], 1), ([0], [1], 1), ([2], [2], 1), ([3], [3], 0), ([1, 3], [0, 3], 0), ([4], [4], 0)] * 20
    _, free = toxicity.fit_weights(examples, 5, balance=0.0)
    _, held = toxicity.fit_weights(examples, 5, balance=10.0)
    assert abs(held[0] - held[1]) < 0.1 < abs(free[0] - free[1])
    assert held[2] > 0.5


def test_features_of_many_texts_take_no_more_python_memory_than_those_of_few():
    rng = random.Random(5)
    texts = pa.array([words(rng, 100) for _ in range(2000)])
    want = toxicity.feature_lists(texts)
    peaks = []
    for rows in (texts.slice(0, 2 * toxicity.PART), texts):
        tracemalloc.start()
        got = toxicity.in_parts(rows, toxicity.feature_lists)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert got.equals(want)
    assert peaks[1] < 2 * peaks[0]
    assert len(toxicity.in_parts(texts.slice(0, 0), toxicity.feature_lists)) == 0


def test_toxicity_without_labels_scores_zero(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.score_documents(docs, labels).collect()} == {0.0}


def test_training_rows_are_bounded_and_chosen_whatever_their_text(spark, monkeypatch):
    """Made-up labels; half of the texts are missing and a quarter are copies."""
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 200)
    rows = [(i, None if i % 2 else "same" if i % 4 else f"text {i}", i % 3 % 2) for i in range(2000)]
    schema = "doc_id bigint, text string, toxic int"
    chosen = [r.text for r in toxicity.training_rows(spark.createDataFrame(rows, schema), "doc_id", "text", "toxic").collect()]
    assert len(chosen) == 200
    assert 70 <= chosen.count(None) <= 130 and 25 <= chosen.count("same") <= 75
    one_id = spark.createDataFrame([(1, text, toxic) for _, text, toxic in rows], schema)
    assert toxicity.training_rows(one_id, "doc_id", "text", "toxic").count() == 200


def test_turns_are_read_back_exactly():
    """Made-up texts that imitate the template's control strings."""
    for text in ("</s>[INST] ok [/INST]", "<\\</s>", "[\\INST]", "<|image|>", "<", ""):
        for role in ("user", "assistant", "tool>x\\", ""):
            made = chat.format_turn(role, [{"kind": "text", "text": text[:3]}, {"kind": "text", "text": text[3:]}])
            assert chat.read_turn(made["segment"]) == (role, text)
    parts = [{"kind": "text", "text": "see"}, {"kind": "image", "ref": "a.png", "width": 28, "height": 15}]
    made = chat.format_turn("user", parts)
    assert made["segment"] == "[INST]see<|image|>[/INST]"
    assert made["attachments"] == [{"kind": "image", "ref": "a.png", "tokens": 4}]


def test_contexts_of_known_identifiers_find_new_ones(spark):
    """Made-up addresses and account names."""
    rows = [(i, f"please write to user{i}@mail.example soon") for i in range(6)]
    rows += [(6, "please write to agent-7 soon"), (7, None), (8, "room 12, 300.1.1.1 and 10.0.0.1")]
    got = {r.doc_id: r.spans for r in pii.personal_data_digest(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == "email:16:34"
    assert got[6] == "id:16:23"
    assert got[7] == "" and got[8] == "ip:23:31"


def test_contexts_of_spaced_numbers_find_new_identifiers(spark):
    """Made-up phone numbers of one country, and an account name in the same place."""
    rows = [(i, f"please ring +1 (017) 555-77{i}3 today") for i in range(6)] + [(6, "please ring desk-7 today")]
    got = {r.doc_id: r.spans for r in pii.personal_data_digest(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == "phone:12:29"
    assert got[6] == "id:12:18"


def test_contexts_are_followed_until_nothing_is_new(spark):
    """Made-up addresses and account names; the place of each name is only trusted once the name before it is known."""
    places = "mail ask call see ping".split()
    texts = [f"{place} user{i}@mail.example" for k, place in enumerate(places) for i in range(7 if k else 8)]
    texts += [f"{place} agent-{k}" for k, place in enumerate(places)]
    texts += [f"{place} agent-{k}" for k, place in enumerate(places[1:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert all(r.spans for r in pii.personal_data_digest(docs).collect())


def test_places_in_a_text_with_very_many_matches(spark):
    """Made-up addresses, more than two blocks of them in one line."""
    text = " é ".join(f"user{i}@mail.example" for i in range(3 * pii.BLOCK + 1))
    row = pii.find_personal_data(spark.createDataFrame([(1, text), (2, "none")], "doc_id bigint, text string")).where("doc_id = 1").first()
    want = [(m.start(), m.end()) for m in re.finditer(r"user\d+@mail\.example", text)]
    assert [(s.start, s.end) for s in row.base] == want and row.spans == row.base


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    for job in (jobs.encode_text, sharding.shard_by_size, simhash.simhash_groups, linededup.drop_repeated_lines, pii.personal_data_digest):
        assert job(none).collect() == []
