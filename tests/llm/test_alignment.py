"""Token alignment against a brute-force version that looks at every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from queuecast.llm import alignment

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def spans(pieces):
    ends = [0]
    for p in pieces:
        ends.append(ends[-1] + len(p))
    return list(zip(ends, ends[1:]))


def expected(texts, files):
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(sorted(set(range(256)) - set(visible)))}
    rows, total = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        ids_b = b.encode(text or "")
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(raw_a) != whole or b"".join(raw_b) != whole:
            rows.append(([], [], "", []))
            continue
        at_a, at_b = spans(raw_a), spans(raw_b)
        links = [(x, y) for x, s in zip(ids_a, at_a) for y, t in zip(ids_b, at_b) if s[0] < t[1] and t[0] < s[1]]
        total.update(links)
        start, groups = 0, []
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end)
                                   for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            start = end
        rows.append((ids_a, ids_b, ";".join(groups), links))
    highest = {}
    for (_, y), n in total.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(len(x), len(y), groups.count(";") + bool(groups), len(links), sum(total[k] == highest[k[1]] for k in links),
             sum(total[k] for k in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for x, y, groups, links in rows]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 5])
def test_alignment_against_all_pairs(spark, files, monkeypatch, frequent):
    """With few frequent pairs most links meet their counts in a join."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "SLICE", 50)
    rng = random.Random(4)
    alphabet = ["the ", "ing", "Straße ", "日本", "é", " ", "\n", "\t", "42", "🙂", "<|endoftext|>", "</s>", "don't ", "qzx"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "  two spaces", "a literal ▁ mark", "\x00", "same text", "same text", "long " * 400]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, links int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_scores(docs, *files).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, files)


def test_no_documents(spark, files):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.alignment_scores(none, *files).collect() == []
