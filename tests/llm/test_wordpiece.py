import random

from ledgerlens.llm.wordpiece import PieceCounter, count_tokens, vocabulary


def greedy(word, pieces):
    """Plain longest match, one piece after the other."""
    tokens = 0
    while word:
        end = next((e for e in range(len(word), 0, -1) if word[:e] in pieces), 0)
        tokens += 1 if end else len(word[0].encode())
        word = word[max(end, 1):]
    return tokens


def test_equals_plain_longest_match():
    random.seed(4)
    for _ in range(300):
        pieces = {"".join(random.choices("abcé", k=random.randint(1, 6))) for _ in range(random.randint(0, 25))}
        counter = PieceCounter(pieces)
        for _ in range(40):
            word = "".join(random.choices("abcéz", k=random.randint(0, 15)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_public_vocabulary_and_odd_rows(spark):
    pieces = vocabulary()
    texts = ["The tokenisation of a whole text, with ümläuts, 漢字 and 🙂.", None, "", " \n\t", "x" * 100_000, "a  a\na"]
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate([*texts, texts[0]])], "text string, doc_id long, n_tokens int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs).collect()}
    known = set(pieces)
    assert got == {i: (len((t or "").split()), sum(greedy("▁" + w, known) for w in (t or "").split()))
                   for i, t in enumerate([*texts, texts[0]]) if i != 4} | {4: got[4]}
    assert got[4][0] == 1 and 100_000 / 16 <= got[4][1] <= 100_000
    assert count_tokens(docs.where("false")).count() == 0
