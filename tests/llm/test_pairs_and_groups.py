"""Near copies, embeddings and quotations against brute force on made-up rows."""

import random

import numpy as np

from quibble.llm.embedding_index import near_embeddings, nearest_first
from quibble.llm.near_copies import forest, near_copies, sketches
from quibble.llm.quotes import link_quotes


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["One", "one", "one two", "", "   \n", None, "w1 " * 20_000, "w1 " * 30_000]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, texts[0], "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_copies(docs, shingle_words=3, percent=85).collect()
    sets = [shingles(t, 3) for t in texts]
    same = lambda a, b: a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = components(len(texts), same)
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert near_copies(docs.limit(0)).collect() == []


def test_sketches_fill_every_place_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1200, dtype=np.uint64)
    sets = [pool[:1], pool[:1000], pool[200:1200]]
    made = sketches(np.concatenate(sets), np.array([0, 1, 1001, 2001]))
    assert (made < np.iinfo(np.uint64).max).all()
    assert abs((made[1] == made[2]).mean() - 800 / 1200) < 0.12


def test_forest_follows_chains():
    linked = np.eye(6, dtype=bool)
    for a, b in ((5, 3), (3, 4), (4, 1)):
        linked[a, b] = linked[b, a] = True
    assert forest(linked).tolist() == [0, 1, 2, 1, 1, 1]


def test_near_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + rng.normal(scale=s, size=(15, 16)) for c, s in zip(centres, np.linspace(0, 0.5, 40))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    rows += [(1000 + k, v) for k, v in enumerate(odd)] + [(None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in near_embeddings(table).collect()}
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    root = forest(linked)
    found = sum(got[k].n_links for k in range(len(vectors)))
    assert len(got) == len(rows)
    assert found >= 0.98 * (linked.sum() - len(vectors))
    assert all(got[k].n_links <= linked[k].sum() - 1 for k in range(len(vectors)))
    assert np.mean([got[k].component_id == root[k] for k in range(len(vectors))]) >= 0.98
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(1000, 1005))
    assert got[None].component_id is None and got[None].kept
    assert near_embeddings(table.limit(0)).collect() == []


def test_many_cells_find_links_along_few_directions(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 24)) + rng.normal(scale=0.01, size=(3000, 24))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_embeddings(table, limit=0.99, cell_vectors=15).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.99
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= linked.sum(axis=1) - 1).all() and found.sum() >= 0.99 * (linked.sum() - len(vectors))
    root = forest(linked)
    assert np.mean([got[k].component_id == root[k] for k in range(len(vectors))]) >= 0.99


def test_cells_come_nearest_first():
    rng = np.random.default_rng(6)
    first, second = (np.sort(rng.integers(0, 9, n)).astype(float) for n in (7, 5))
    every = sorted(a + b for a in first for b in second)
    got = list(nearest_first(first.tolist(), second.tolist(), 10.0))
    assert [first[i] + second[j] for i, j in got] == [x for x in every if x <= 10] and len(set(got)) == len(got)


def test_quotes_rebuild_conversations(spark):
    # Messages made up for this test.
    messages = [
        (1, 10, "Shall we meet?\nOn Monday."),
        (2, 11, "On 3 May Ann wrote:\n> Shall we   meet?\n> On Monday.\nYes, at ten."),
        (3, 12, "> > Shall we meet?\n> > On Monday.\n> Yes, at ten.\nFine."),
        (4, 13, ">> SHALL WE MEET?\n>> On Monday.\n> a text that is lost\nLate answer"),
        (5, 9, "> Yes, at ten.\nSent before what it quotes"),
        (6, 14, None),
        (6, 14, None),
        (None, 15, "no id"),
    ]
    table = spark.createDataFrame(messages, "message_id long, sent_at long, text string")
    got = {r.message_id: r for r in link_quotes(table).collect()}
    seen = {k: (r.conversation_id, r.reply_to, r.position, r.quote_levels, r.text) for k, r in got.items()}
    assert seen == {
        1: (1, None, 1, 0, "Shall we meet?\nOn Monday."),
        2: (1, 1, 2, 1, "Yes, at ten."),
        3: (1, 2, 3, 2, "Fine."),
        4: (1, 1, 4, 2, "Late answer"),
        5: (5, None, 1, 1, "Sent before what it quotes"),
        6: (6, None, 1, 0, ""),
        None: (None, None, 1, 0, "no id"),
    }


def test_quoted_paragraphs_and_frequent_texts(spark):
    # Messages made up for this test.
    messages = [
        (1, 1, "Shall we meet?\n\nThe room is free on Monday.\n-- \nAnn"),
        (2, 2, "> The room is free on Monday.\nGood."),
        (3, 3, "> Shall we meet?\n>\n> The room is free on Monday.\nI will come."),
        (10, 4, "The report is done."),
        (11, 5, "> The report is done.\nThanks!"),
        (20, 6, "The cake is ready."),
        (21, 7, "> The cake is ready.\nThanks!"),
        (22, 8, ">> The cake is ready.\n> Thanks!\nEnjoy."),
        (12, 9, "You are welcome.\n> Thanks!\n>> The report is done."),
        (30, 10, "> Thanks!\nFor what?"),
    ]
    table = spark.createDataFrame(messages, "message_id long, sent_at long, text string")
    got = {r.message_id: (r.conversation_id, r.reply_to) for r in link_quotes(table).collect()}
    assert got == {
        1: (1, None), 2: (1, 1), 3: (1, 1), 10: (10, None), 11: (10, 10), 20: (20, None), 21: (20, 20), 22: (20, 21),
        12: (10, 11), 30: (10, 11),
    }


def test_only_lines_above_quotations_are_introductions(spark):
    # Messages made up for this test.
    messages = [
        (1, "On Monday Ann wrote:\nnothing at all."),
        (2, "Hello.\nOn Monday, 3 May, Ann Lee\n<ann@mail.example> wrote:\n\n> On Monday Ann wrote:\n> nothing at all.\nTrue."),
        (3, "On time, as ever.\nShe wrote:\n> nothing at all."),
        (4, "On time.\n> True.\nYes."),
        (5, "What Ann wrote:\n> True."),
    ]
    table = spark.createDataFrame([(k, k, text) for k, text in messages], "message_id long, sent_at long, text string")
    got = {r.message_id: (r.reply_to, r.text) for r in link_quotes(table).collect()}
    assert got == {
        1: (None, messages[0][1]),
        2: (1, "Hello.\n\nTrue."),
        3: (None, "On time, as ever.\nShe wrote:"),
        4: (2, "On time.\nYes."),
        5: (2, "What Ann wrote:"),
    }
    assert link_quotes(table.limit(0)).collect() == []
