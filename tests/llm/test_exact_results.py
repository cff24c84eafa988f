"""Operators with one right result, against brute force over small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from armature.llm import fingerprints, packing, sharding, simhash, substrings, warc
from armature.llm.components import connected_components
from armature.llm.tables import drawn, hash_limit
from tests.llm.rows import documents, odd_documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_documents())


def test_repeated_bytes_equal_a_count_of_all_windows(docs):
    rows = [(i, (t or "").encode()) for i, t in odd_documents()]
    seen = Counter(raw[k : k + 400] for _, raw in rows for k in range(len(raw) - 399))
    expected = []
    for doc_id, raw in rows:
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 399):
            if seen[raw[k : k + 400]] > 1:
                gone[k : k + 400] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        expected.append((doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = [tuple(r) for r in substrings.removal_digests(substrings.repeated_spans(docs)).collect()]
    assert Counter(found) == Counter(expected)
    assert any(0 < r[2] < r[1] for r in found)


def test_long_texts_are_hashed_in_pieces_with_the_same_result(monkeypatch):
    rng = np.random.default_rng(5)
    shared = rng.integers(97, 123, 1500, np.uint8).tobytes().decode()
    texts = [rng.integers(97, 123, n, np.uint8).tobytes().decode() + shared + "tail" for n in (0, 1234, 5000)]
    batch = pd.DataFrame({"row_key": [1, 2, 3], "text": texts})

    def windows():
        found = pd.concat(substrings._find_stretches(iter([batch])))
        spans = [[s for s in found.to_dict("records") if s["row_key"] == key] for key in batch["row_key"]]
        opened = pd.concat(substrings._open_windows(iter([batch.assign(spans=spans)])))
        return sorted(zip(opened["row_key"], opened["first"], opened["core"], opened["whole"], strict=True))

    whole = windows()
    assert len(whole) == sum(len(t) - 399 for t in texts)
    monkeypatch.setattr(substrings, "CHUNK", 700)
    assert windows() == whole


def test_passages_of_fifty_words_are_cut_however_few_bytes_they_have(spark):
    short = "".join(w[:2] + " " for w in prose(20, 75).split())  # made up for the test, like all texts here
    passage, less = short[:150], short[150:222]
    assert len(passage.split()) == 50 and len(less.split()) == 24
    rows = [
        (1, prose(21, 70) + " " + passage + prose(22, 9)), (2, passage.replace(" ", "\n", 20) + prose(23, 30)), (3, prose(24, 60) + " " + less + "end"),
        (4, less + prose(25, 50)), (5, passage[3:] + prose(26, 20)), (6, passage + "\u00fc " + passage), (7, None), *((20 + i, t) for i, (_, t) in enumerate(odd_documents())),
    ]
    seen = Counter(raw[k : k + 400] for _, t in rows for raw in [(t or "").encode()] for k in range(len(raw) - 399))
    words = Counter(tuple(w[k : k + 50]) for _, t in rows for w in [re.findall(rb"\S+", (t or "").encode())] for k in range(len(w) - 49))
    expected = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        places = [m.span() for m in re.finditer(rb"\S+", raw)]
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 399):
            if seen[raw[k : k + 400]] > 1:
                gone[k : k + 400] = True
        for k in range(len(places) - 49):
            if words[tuple(raw[a:b] for a, b in places[k : k + 50])] > 1:
                gone[places[k][0] : places[k + 49][1]] = True
        expected[doc_id] = None if text is None else bytes(b for b, g in zip(raw, gone, strict=True) if not g).decode("utf-8", "ignore")
    cut = {r["doc_id"]: r["text"] for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == expected
    assert cut[2] == " " + prose(23, 30) and cut[6] == " \u00fc  " and cut[4] == rows[3][1]


def test_removing_repeats_keeps_all_columns_and_rows(docs):
    cut = substrings.remove_repeats(docs)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()


def test_removing_repeats_keeps_values_of_columns_with_its_own_names(spark):
    rows = [(i, t, f"key {i}", [i], i, "w") for i, t in enumerate([prose(1, 200), prose(1, 200), "short", None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, row_key string, spans array<int>, row int, core string")
    found = {r["doc_id"]: tuple(r) for r in substrings.remove_repeats(table).collect()}
    assert {i: r[2:] for i, r in found.items()} == {r[0]: r[2:] for r in rows}
    assert found[0][1] == found[1][1] == "" and found[2][1] == "short" and found[3][1] is None


@pytest.mark.parametrize("total", [0, 50, 10**5, 10**11, 10**18])
def test_samples_are_drawn_at_any_size(spark, total):
    """Hashes spread evenly over 64 bits, so the share of them up to the limit is that of the rows drawn."""
    limit = hash_limit(1000, total)
    assert -(2**63) <= limit < 2**63
    assert (limit + 2**63 + 1) / 2**64 * total == pytest.approx(min(total, 1000), rel=1e-3)
    assert spark.range(20).where(drawn(1000, total, "id")).count() == (20 if total <= 1000 else 0)


def brute_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs):
    rows = [(i, brute_fingerprint(t)) for i, t in odd_documents()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    found = Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == Counter((i, f, ids[g]) for (i, f), g in zip(rows, group, strict=True))


@pytest.mark.parametrize("node_limit", [200_000, 3])
def test_trie_links_connect_what_all_pairs_connect(spark, node_limit):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-(2**63), 2**63, 12)
    values = {int(s) for s in seeds}
    for seed in seeds.tolist():
        for _ in range(25):
            bits = rng.choice(63, rng.integers(1, 5), replace=False)
            seed ^= int(sum(1 << int(b) for b in bits))
            values.add(seed)
    values = sorted(values)
    root = {v: v for v in values}
    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(table, 2, node_limit)).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 201
    assert {r["component"] for r in found} == {0}


def test_edited_fingerprints_are_those_of_the_edited_texts(spark):
    rows = [(i, t) for i, t in odd_documents() if i not in (10, 11, None)]
    found = {r["doc_id"]: r for r in fingerprints.edited_neighbours(documents(spark, rows)).collect()}
    assert sorted(found) == sorted(i for i, _ in rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        size = len(text) // 4
        edited = text[: len(text) - size] + following[:size]
        row = found[doc_id]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.encoded(fingerprints.fingerprint(text))
        assert row["edited_fingerprint"] == fingerprints.encoded(fingerprints.fingerprint(edited))
    assert found[1]["near_next"] == 1.0
    assert 0.6 < found[12]["near_edited"] < 0.9


def test_fingerprints_add_up_in_any_order():
    one, two = prose(20, 40), prose(21, 40)
    both = fingerprints.fingerprint(one) + fingerprints.fingerprint(two)
    assert (fingerprints.fingerprint(f"{one}\n{two}") == both).all()
    assert (fingerprints.fingerprint(f"{two}\n{one}") == both).all()
    assert (fingerprints.fingerprint(f"{one}\n{one}") != fingerprints.fingerprint(one)).any()


def test_every_row_of_odd_ids_gets_a_fingerprint(docs):
    assert fingerprints.edited_neighbours(docs).count() == docs.count()


def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_hold_every_token_once(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary())
    expected = Counter()
    for doc_id, text in odd_documents():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.update((doc_id, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes()), len(ids)) for at in range(0, len(ids), 256))
    rows = packing.pack(docs, vocabulary(), 256).collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


@pytest.mark.parametrize("text", ["It's 3x <|endoftext|> ok", "İstanbul ΣΑΣ नमस्ते", "a b c\td  e", "Don't_stop!!! x2"])
def test_words_encode_as_the_whole_text(text):
    encoder = packing.WordEncoder(open(vocabulary(), encoding="utf-8").read())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_patterns_cover_the_histogram_with_little_waste():
    counts = {3: 40, 7: 100, 11: 35, 16: 12, 5: 1}
    used: Counter = Counter()
    solved = packing.solve_patterns(counts, 16)
    for pattern, times in solved:
        assert sum(k * n for k, n in pattern.items()) <= 16
        used.update({k: n * times for k, n in pattern.items()})
    assert used == counts
    assert sum(t for _, t in solved) <= 1.1 * sum(k * n for k, n in counts.items()) / 16 + 3


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_one(spark):
    topology = sharding.even_topology(2, 2, 2)
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(1).alias("slot")).union(spark.createDataFrame([(None, 1), (None, 1), (7, 1)], "doc_id long, slot int"))
    rows = sharding.assign_shards(table, "doc_id", topology, sharding.with_new_region(topology, 8)).collect()
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == 4003
    assert all(380 < len(s) < 620 for s in slots.values())


def test_archives_round_trip(spark):
    pages = [(3, "http://www.b.org/x", "<p>é\r\n\r\nWARC/1.1</p>"), (1, "https://a.b.org/y#z", "same"), (2, "http://b.org/x", "same"), (5, None, None), (6, "http://c.com", ""), (None, "http://c.com/ a", "lost")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    rows = warc.archive_pages(table, F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))).collect()
    found = {r["page_id"]: r for r in rows}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(raw)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: 1, 6: 5}
    ordered = [(r["key_range"], r["url_key"], r["captured_at"]) for r in sorted(rows, key=lambda r: r["key_range"])]
    assert [x[1:] for x in ordered] == sorted(x[1:] for x in ordered)


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7])
def test_loser_tree_merges_sorted_runs(runs):
    rng = np.random.default_rng(runs)
    lists = [sorted((f"k{rng.integers(20)}", "t", int(i)) for i in rng.integers(0, 99, rng.integers(0, 12))) for _ in range(runs)]
    assert list(warc.LoserTree(lists)) == sorted(x for run in lists for x in run)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    topology = sharding.even_topology(1, 1, 2)
    for result in (
        simhash.near_duplicates(none), substrings.repeated_spans(none), fingerprints.edited_neighbours(none),
        packing.pack(none, vocabulary()), sharding.assign_shards(none, "doc_id", topology),
        warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), F.current_timestamp()),
    ):
        assert result.count() == 0
