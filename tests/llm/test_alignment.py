"""Token links against a plain comparison of byte ranges."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import alignment
from stockflow.llm.pieces import read_vocabulary

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = ["The river light", "The river", "the  quiet\n\nmarket\t7 \n", "\nstarts with a line", " space first", "a\r\nb word\r next", "wide　 space \xa0\nx", "has ▁ mark", "", None,
         "naïve 你好 <s> </s> <|endoftext|>", "it's   ", "x" * 3000, "river " * 500, "The river light"]


def _brute(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    import sentencepiece
    import tokenizers

    a_coder = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_bytes = {i: piece for piece, i in read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json")).items()}

    def b_bytes(i):
        piece = b_coder.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = [(i, a_bytes[i]) for i in a_coder.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, b_bytes(i)) for i in b_coder.encode(text or "")]
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            found.append(None)
            continue
        spans = [np.cumsum([0, *(len(x) for _, x in t)]).tolist() for t in (a, b)]
        links = []
        for i in range(len(a)):
            for j in range(len(b)):
                if max(spans[0][i], spans[1][j]) < min(spans[0][i + 1], spans[1][j + 1]):
                    links.append((a[i][0], b[j][0]))
        cuts = sorted(set(spans[0]) & set(spans[1]))
        groups = ";".join("|".join(",".join(str(t[k][0]) for k in range(len(t)) if lo <= s[k] < hi) for t, s in ((a, spans[0]), (b, spans[1]))) for lo, hi in zip(cuts, cuts[1:]))
        found.append((len(a), len(b), len(cuts) - 1, links, groups))
    count = Counter(pair for x in found if x for pair in set(x[3]))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], x[2], len(x[3]), sum(count[p] == best[p[0]] for p in x[3]), sum(count[p] for p in x[3]), hashlib.sha256(x[4].encode()).hexdigest()) for x in found]


@pytest.mark.parametrize("most", [1 << 20, 5])
def test_links_equal_overlapping_byte_ranges(spark, monkeypatch, most):
    monkeypatch.setattr(alignment, "MOST_PAIRS", most)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        found = alignment.align(docs, read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json")), file.read()).collect()
    got = {r["doc_id"]: tuple(r)[1:8] for r in found}
    assert got == dict(enumerate(_brute(TEXTS)))


def test_odd_and_missing_rows(spark, odd_docs):
    known = read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    assert alignment.align(odd_docs, known, pieces).count() == odd_docs.count()
    assert alignment.align(odd_docs.limit(0), known, pieces).count() == 0


def test_matrix_product():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))

    def sparse(m):
        rows, columns = np.nonzero(m)
        return alignment.Matrix(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    product = sparse(x).times(sparse(y))
    dense = np.zeros((7, 5), int)
    dense[product.row_of_value(), product.columns] = product.values
    assert (dense == x @ y).all()
