import random
import re

from harvestry.llm.jaccard import near_duplicates, without_near_duplicates


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[root(i)] = min(lowest.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), lowest[root(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([6, 20, 80, 300]))]
        for _ in range(rng.randrange(1, 7)):
            rows.append((len(rows), edited(rng, base, rng.randrange(0, 1 + len(base) // 25))))
    rows += [(1000 + i, passage + " " + " ".join(word() for _ in range(30))) for i in range(20)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "One two"), (2004, "one  TWO\n"), (2005, "one two three"),
             (2006, "Élan one two three four"), (2007, "élan one two three four"), (2008, "x " * 50_000), (2009, "x " * 9)]
    rng.shuffle(rows)
    found = near_duplicates(documents(rows)).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


def test_large_group_of_near_copies_is_compared_in_blocks(documents, monkeypatch):
    from harvestry.llm import jaccard
    monkeypatch.setattr(jaccard, "TILE_ROWS", 16)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, edited(rng, base, rng.randrange(0, 4))) for i in range(90)]
    found = near_duplicates(documents(rows)).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_tables(documents):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "q")]
    found = near_duplicates(documents(rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(7, 2, 7), (7, 2, 7), (None, 2, None), (3, 1, 3)], key=str)
    assert near_duplicates(documents([])).collect() == []


def test_unrelated_texts_with_one_id_are_both_kept(documents):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "xyz")
    rows = [(5, one), (5, two), (3, one + " more"), (9, two + " more"), (7, three), (7, "q r s"), (7, three), (None, one)]
    found = without_near_duplicates(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(
        [(3, one + " more"), (5, two), (7, three), (7, "q r s"), (None, one)], key=str)


def test_long_texts_that_share_a_passage_are_not_written_as_pairs(documents, spark, monkeypatch):
    from harvestry.llm import jaccard
    rng, written = random.Random(8), {}
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = text(200)
    rows = [(i, " ".join(text(rng.randrange(1200, 2500)) + passage)) for i in range(60)]
    # Near copies on both sides of the size at which bitmaps get wider.
    for size in (853, 1706):
        base = text(size)
        rows += [(len(rows) + i, " ".join(base[:size - 80 + 20 * i] + text(i))) for i in range(9)]
    stored = jaccard.stored

    def counted(df, name):
        written[name] = stored(df, name)
        return written[name]

    monkeypatch.setattr(jaccard, "stored", counted)
    found = near_duplicates(documents(rows)).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)
    assert written["crossing-pairs"].count() < 20


def test_shingles_are_shuffled_once_to_find_shared_ones(documents, monkeypatch):
    from harvestry.llm import jaccard
    plans, stored = {}, jaccard.stored

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(jaccard, "stored", planned)
    rows = [(i, " ".join(f"w{j}" for j in range(i % 3, 40))) for i in range(9)]
    assert sorted(tuple(r) for r in near_duplicates(documents(rows)).collect()) == brute_force(rows)
    assert plans["shared-tokens"].count("Exchange hashpartitioning(token") == 1
