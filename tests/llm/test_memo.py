"""The store of words seen before: bounded, and it keeps the words that come again."""

from equitylens.llm.memo import Memo


def test_frequent_words_stay_when_the_store_is_full():
    made = []
    memo = Memo(lambda words: [made.append(w) or w.encode() for w in words], limit=20)
    for k in range(200):
        assert memo.joined(["the", f"w{k}", "the"]) == f"thew{k}the".encode()
        assert len(memo.known) + len(memo.older) <= 20
    assert made.count("the") == 1 and len(made) == 201
