import zlib
from collections import Counter, defaultdict

import pytest

from harvestry.llm.ring_shards import dealt_ranges, ring_shards


def dealt(docs, shards, slack=0.0):
    return ring_shards(docs, shards, slack).collect()


@pytest.fixture(scope="module")
def corpus(documents):
    """A third of all rows are copies of one text; some are null, empty or repeated."""
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}") for i in range(3000)]
    return documents([*rows, (5, None), (6, None), (7, ""), (None, "x"), (None, None), *[(9000, "same row")] * 40])


@pytest.mark.parametrize("shards", [1, 7, 40, 5000])
def test_row_counts_differ_by_one_at_most(corpus, shards):
    rows, slots = dealt(corpus, shards), defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == corpus.count() and set(slots) <= set(range(shards))
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in corpus.collect())
    assert texts == Counter((r.doc_id, r["size"], r.text_crc32) for r in rows)


def test_reruns_agree_and_small_groups_of_copies_stay_together(documents):
    rows = [(i, f"text {i // 3}") for i in range(3000)]
    first, again = dealt(documents(rows), 10), dealt(documents(rows[::-1]).repartition(11), 10)
    assert sorted(first) == sorted(again)
    groups = defaultdict(set)
    for r in first:
        groups[r.text_crc32].add(r.shard)
    assert sum(len(g) == 1 for g in groups.values()) > 0.95 * len(groups)


def test_few_rows_move_to_an_added_shard_with_slack(documents):
    docs = documents([(i, f"text {i}") for i in range(20_000)])
    before, after = ({r.doc_id: r.shard for r in dealt(docs, n, 0.1)} for n in (20, 21))
    assert max(Counter(after.values()).values()) <= 20_000 / 21 * 1.1 + 1
    assert sum(before[i] != after[i] for i in before) < 0.15 * len(before)


def test_full_shards_pass_on_to_the_next_with_room():
    ranges = dealt_ranges({3: 90, 40_000: 10}, 4)
    taken = Counter()
    for _segment, first, last, shard, slot in ranges:
        assert slot == taken[shard]
        taken[shard] += last - first + 1
    assert taken == {0: 25, 1: 25, 2: 25, 3: 25}
    assert sorted(i for _s, a, b, _shard, _slot in ranges for i in range(a, b + 1)) == list(range(100))


def test_empty_table(documents):
    assert dealt(documents([]), 40) == []
