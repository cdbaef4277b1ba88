"""The text-corpus operators against brute force, exact round trips and held-out
examples.  All texts, addresses, keys and tokens here are made up for the tests."""

from __future__ import annotations

import base64
import json
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

pytest.importorskip("pdforge.llm")

import corpus_pipeline
from pdforge.llm import decontaminate, graph_search, mixing, page_text, personal_data, secret_scan, sharding, simhash
from pdforge.llm import token_files, toxicity
from pdforge.llm.components import connected_components
from pdforge.sources.sinks import write_table

DOCS = "doc_id long, text string, source string, copies int"
SOME_WORDS = [f"{a}{b}{c}" for a in "bdgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(SOME_WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Near copies, exact copies, repeated rows, missing ids and empty texts."""
    rng = random.Random(5)
    rows = [(k, sentence(rng, rng.choice([1, 4, 60, 300])), rng.choice(["a", "b", None]), k) for k in range(120)]
    long = sentence(rng, 400).split()
    for k in range(200, 240):
        words = list(long)
        words[rng.randrange(400)] = "changed"
        rows.append((k, " ".join(words), "b", 0))
    rows += [rows[3], rows[3], (None, "no id here", "a", 1), (500, None, None, None), (501, "", "a", 2), (502, " \n\t ", "a", 2)]
    return rows


def simhash_by_hand(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, corpus):
    got = simhash.near_duplicate_groups(spark.createDataFrame(corpus, DOCS)).collect()
    prints = [simhash_by_hand(t) for _, t, _, _ in corpus]
    group = list(range(len(corpus)))
    for a, b in combinations(range(len(corpus)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(corpus, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], p, smallest[g]) for r, p, g in zip(corpus, prints, group)), key=repr)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == want
    kept = simhash.drop_near_duplicates(spark.createDataFrame(corpus, DOCS)).collect()
    assert len(kept) == len(set(group))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [(v,) for v in [sum(1 << b for b in c) for n in range(3) for c in combinations(range(12), n)]]
    links = simhash.close_fingerprints(spark.createDataFrame(values, "fingerprint long"), max_distance=1)
    assert {r.root for r in connected_components(links).collect()} == {0}


@pytest.mark.parametrize("total", [1_000, 10**7, 10**11])
def test_thresholds_cover_every_close_pair(total):
    plan = simhash.plan_partitions(total, np.full((64, 64), total / 4) + np.eye(64) * total / 4, 3)
    assert sum(threshold + 1 for _, threshold in plan) == 4
    assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{k: 0 for k in range(51)}, 100: 100, 101: 100}


def test_disguised_words_are_found(spark):
    rng = random.Random(1)
    docs = [(k, sentence(rng, 40) + (" blorgface " if k % 4 == 0 else " ") + sentence(rng, 5)) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(table, labels)
    score = model.scorer()
    assert all((score(text) >= 0.5) == (k % 4 == 0) for k, text in docs)
    for hidden in ("bl0rgf4ce", "b l o r g f a c e", "blooorgface", "BLORGFACE!!"):
        assert score(f"the {hidden} here") >= 0.5
    for spaced in ("a b l o r g f a c e", "b a n d e n b l o r g f a c e g o r", "b-a-n-b-l-0-r-g-f-a-c-e"):
        assert score(f"the {spaced} here") >= 0.5
    assert score(None) == score("") < 0.5
    none = toxicity.fit_toxicity(table, labels.where("toxic = 0"))
    assert none.scorer()("blorgface") < 0.5


def test_short_words_and_repeated_letters_are_found(spark):
    """The abusive words are made up."""
    rng = random.Random(11)
    marks = [" zaff ", " qox ", " wux "]
    docs = [(k, sentence(rng, 40) + (marks[k // 4 % 3] if k % 4 == 0 else " ") + sentence(rng, 5)) for k in range(240)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)], "doc_id long, toxic int")
    score = toxicity.fit_toxicity(table, labels).scorer()
    for hidden in ("qox", "WUX!", "q o x", "q0x", "zaaff", "qoox", "q" + "o" * 60 + "x"):
        assert score(f"the {hidden} here") >= 0.5, hidden
    assert score("the qoxen here") < 0.5


@pytest.fixture(scope="module")
def many_labelled(spark):
    """Documents and labels with a made-up insult that only the last toxic documents in the
    order of a hash have."""
    rng = random.Random(12)
    ids = [r.id for r in spark.range(5_000).where("id % 2 = 0").orderBy(F.xxhash64("id"), "id").collect()]
    marks = dict.fromkeys(ids, " blorgface ") | dict.fromkeys(ids[2_100:], " quazzlewit ")
    table = spark.createDataFrame([(k, sentence(rng, 5) + marks.get(k, " ") + sentence(rng, 2)) for k in range(5_000)], "doc_id long, text string")
    return table, spark.range(5_000).selectExpr("id as doc_id", "int(id % 2 = 0) as toxic")


def test_texts_without_a_label_are_not_shuffled(spark, tmp_path, monkeypatch):
    """The texts are made up.  Repeated documents stay, of repeated labels the toxic one counts."""
    docs = [(k, f"text {k}") for k in range(3000)] + [(7, "text 7"), (8, None), (None, "no number")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    labels = [(k, int(k % 3 == 0)) for k in range(20)] + [(7, 1), (9, 0), (10, None), (11, 2), (12, None), (None, 1), (9999, 1)]
    written = {}

    def kept(df, name):
        plan = df._jdf.queryExecution().executedPlan().toString()
        written[name] = (write_table(df, name), plan)
        return written[name][0]

    monkeypatch.setattr(toxicity, "write_table", kept)
    settings = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.optimizer.runtime.bloomFilter.numBits")}
    toxicity.fit_toxicity(spark.read.parquet(str(tmp_path / "documents")), spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows, plan = written["labelled_texts"]
    want = [(int(k % 3 == 0 or k == 7), f"text {k}") for k in [*range(20), 7]] + [(0, None)]
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(want, key=repr)
    assert "might_contain" in plan and settings == {k: spark.conf.get(k) for k in settings}


def test_every_labelled_document_counts(many_labelled):
    score = toxicity.fit_toxicity(*many_labelled).scorer()
    assert score("the blorgface here") >= 0.5 and score("the quazzlewit here") >= 0.5
    assert score("the blanket here") < 0.5


def test_the_pipeline_drops_every_kind_of_toxic_document(spark, many_labelled, tmp_path):
    docs, labels = many_labelled
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(1, 5_000, 2))


def test_token_files_give_back_every_id(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    odd = ["".join(rng.choice(" \n\tab.,'s1é漢 ") for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(r[0], r[1]) for r in corpus] + [(1000 + k, t) for k, t in enumerate(odd)]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, 2, sequence_length=64)
    got = token_files.read_documents(files).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [(d, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for d, t in rows]
    want = [(d, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, i in ids]
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=repr) == sorted(want, key=repr)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(r.doc_id for r in got if r.doc_id is not None)
    batch = token_files.open_sequences(files.first().file).get_batch(0)
    assert batch.column("tokens").flatten().to_numpy(zero_copy_only=True).size == len(batch) * 64


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, rng.randrange(1, 30)), "big" if k % 3 else rng.choice(["s1", "s2", None]), 0) for k in range(3000)]
    plan, sizes = mixing.mixture_plan(spark.createDataFrame(rows, DOCS))
    from pyspark.sql import functions as F

    taken = mixing.with_copies(sizes, plan, F.col("hash")).groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    total = sum(r.source_size for r in taken)
    assert abs(sum(r.target for r in taken) - 1.5 * total) < 1
    assert all(r.most <= 2 and r.target <= 2 * r.source_size and abs(r.taken - r.target) <= 60 for r in taken)
    open_level = {r.target / w for r, w in zip(sorted(taken, key=lambda r: (r.source is None, r.source)), (3, 1, 2, 3)) if r.target < 2 * r.source_size - 1e-6}
    assert max(open_level) - min(open_level) < 1e-6


def test_ring_fills_shards_evenly(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    keys = [(k if k % 3 else 7,) for k in range(2000)] + [(None,)] * 40
    got = sharding.place_on_ring(spark.createDataFrame(keys, "doc_id long"), "doc_id", 7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert len(got) == 2040 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.place_on_ring(spark.createDataFrame([], "doc_id long"), "doc_id", 7).count() == 0


def test_slack_keeps_keys_in_place():
    counts = {c: 10 for c in range(0, 1 << sharding.CELL_BITS, 16)}
    total = sum(counts.values())
    moved = lambda capacity: sum(len({s for *_, s, _ in [x]}) for x in sharding.deal_cells(counts, capacity))
    even, roomy = [total // 8] * 8, [total] * 8
    assert moved(roomy) == len(counts) <= moved(even)


def test_nearest_neighbours_against_all(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector repeated very often
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    usable = graph_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v")
    found = graph_search.nearest_neighbours(usable, usable.where("id % 50 = 0"), k=5, shard_rows=500).collect()
    wide = vectors.astype(float)
    unit, hits = wide / np.linalg.norm(wide, axis=1, keepdims=True), 0
    for q in range(0, 1500, 50):
        own = [r.id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        score = np.round(unit @ unit[q], 9)
        score[q] = -9
        hits += len(set(own) & set(np.lexsort((np.arange(1500), -score))[:5].tolist()))
        assert len(own) == 5
    assert hits >= 0.9 * 150


def test_edited_passages_are_found_and_clean_text_is_not(spark):
    rng = random.Random(6)
    items = [(k, sentence(rng, 40)) for k in range(20)]
    rows, want = [], set()
    for k in range(100):
        text = sentence(rng, 200)
        if k % 5 == 0:
            item = list(items[k % 20][1])
            for _ in range(k % 4 * 4):
                item[rng.randrange(len(item))] = rng.choice("xyz")
            text, _ = f"{text}\n {''.join(item).upper()}  {text}", want.add((k, k % 20))
        rows.append((k, text, None, 0))
    docs = spark.createDataFrame([*rows, (900, None, None, 0), (901, "", None, 0)], DOCS)
    found = decontaminate.find_passages(docs, spark.createDataFrame([*items, (50, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, p.item_id) for r in found for p in r.passages} == want
    first = next(p for r in found for p in r.passages if r.doc_id == 0)
    assert (first.first_word, first.end_word, first.edits) == (200, 240, 0)


@pytest.mark.parametrize("before, after", [("", ""), ("", " and more text after it"), ("some text before it ", "")])
def test_passages_with_lost_or_added_characters_are_found_at_the_ends_of_a_text(before, after):
    item = sentence(random.Random(8), 25)[:100].strip()
    index = decontaminate.PassageIndex([(1, item)])
    for at in (0, 1, 12, 50, len(item) - 13, len(item) - 1):
        for changed, edits in ((item[:at] + item[at + 1 :], 1), (item[:at] + item[at + 5 :], 5), (item[:at] + "xyz" + item[at:], 3)):
            found = index.search(["another text", before + changed + after, "another text"])
            assert [[p.item_id for p in f] for f in found] == [[], [1], []], (at, changed)
            assert found[1][0].edits <= edits


def test_personal_data():
    text = "Mail a.b@mail.example.org or x at host dot org, +49 30 1234567, card 4111 1111 1111 1111, from 10.0.0.1 not 10.0.0.999"
    find = personal_data.finder(personal_data.fit_model())
    spans, empty = find([text, None])
    assert [(s.kind, text[s.start : s.end]) for s in spans if s.kind in personal_data.FORMATS] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567"),
    ]
    assert empty == []
    judged = {s.kind for s in find(["call 030 123 4567 or pay to DE89370400440532013000"])[0]}
    assert judged == {"local_phone", "bank_account"}
    assert not find(["order 123 456 7890, version 12.34.567 of 2020-01-02"])[0]


def test_spelled_out_addresses():
    find = personal_data.finder(personal_data.fit_model())
    for address in ("jodoe [AT] host [DOT] com", "JODOE AT HOST DOT COM", "jodoe at host.org", "jodoe(at)host(dot)net"):
        text = f"please write to {address} today"
        assert [text[s.start : s.end] for s in find([text])[0] if s.kind == "spelled_email"] == [address]
    for text in ("look at the dot on the map", "We arrived at noon.Then we left", "they look at host.name first"):
        assert personal_data.candidates(text) and not find([text])[0], text


def test_national_phone_numbers():
    find = personal_data.finder(personal_data.fit_model())
    for number in ("030 1234567", "0171 1234567", "07700 900123", "5551234567", "(030) 123-4567"):
        text = f"please call {number} today"
        assert [text[s.start : s.end] for s in find([text])[0]] == [number]
        assert not find([text.replace("please call", "the invoice").replace("(030) ", "030-")])[0], number
    two = "030 1234567 0171 7654321"
    assert {two[s.start : s.end] for s in personal_data.candidates(two)} >= {"030 1234567", "0171 7654321"}


def _der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82, *len(body).to_bytes(2, "big")])
    return bytes([tag]) + size + body


def test_encoded_secrets_need_the_right_structure():
    numbers = b"".join(_der(2, bytes([k + 1]) * n) for k, n in enumerate([1, 64, 3, 64, 32, 32, 32, 32, 32]))
    key = _der(0x30, numbers)
    encode = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{encode({'alg': 'HS256'})}.{encode({'sub': 'nobody'})}.{'A' * 43}"
    kinds = lambda t: [s.kind for s in secret_scan.find_secrets(t) if s.kind in secret_scan.CONFIRMED]
    assert kinds(f"key {base64.b64encode(key).decode()} end") == ["der_key"]
    assert kinds(f"key {base64.b64encode(key[:-1]).decode()} end") == []
    assert kinds(f"key {key.hex()} end") == ["der_key"]
    assert kinds(f"Bearer {token}") == ["signed_token"]
    assert kinds("eyJhbGciOiJub25l.eyJhbGciOiJub25l.AAAA") == []
    assert [s.kind for s in secret_scan.find_secrets("API_key = 'abc123'; token: abc")] == ["assign"]
    assert secret_scan.find_secrets(None) == []


def test_keys_with_escaped_line_ends_are_found():
    """The key is made up: numbers without meaning in the structure of a key."""
    key = _der(0x30, b"".join(_der(2, bytes([k + 1]) * n) for k, n in enumerate([1, 64, 3, 64, 32, 32, 32, 32, 32])))
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{base64.encodebytes(key).decode()}-----END RSA PRIVATE KEY-----\n"
    once = json.dumps({"type": "account", "private_key": pem})
    for text in (pem, once, json.dumps(once), once.replace("/", "\\/"), json.dumps(pem.replace("\n", "\r\n"))):
        found = [s for s in secret_scan.find_secrets(text) if s.kind == "pem_key"]
        assert len(found) == 1, text
        assert text[found[0].start : found[0].end].startswith("-----BEGIN") and text[: found[0].end].endswith("KEY-----")


@pytest.mark.parametrize("page, texts", [
    ("<p>one <svg class='icon'/>two</p><p>three</p>", ["one two", "three"]),
    ("<p>one</p><svg/><p>two</p><svg><text>drawn</text></svg><p>three</p>", ["one", "two", "three"]),
    ("<p>one</p><object data=x><p>two</p><object>hidden</object><p>three</p>", ["one", "two", "three"]),
    ("<p>one <svg><svg>a</svg>b</svg>two</p>", ["one two"]),
    ("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then</p>", ["if x=2 then"]),
    ("<p>one</p><script>'<svg>'</script><p>two</p><style>p {} <p>three", ["one", "two"]),
])
def test_hidden_elements_take_no_other_text_along(page, texts):
    assert [b.text for b in page_text.leaf_blocks(page)] == texts


def test_main_text_of_unseen_pages():
    labeller, rng = page_text.fit_labeller(), np.random.default_rng(77)
    right = blocks = 0
    for _ in range(150):
        page, labels = page_text.invented_page(rng, page_text.invented_words(rng))
        chance = labeller.chance([page_text.block_vectors(page_text.leaf_blocks(page))])[0]
        right, blocks = right + int(((chance >= 0.5) == np.array(labels, bool)).sum()), blocks + len(labels)
    assert right >= 0.99 * blocks
    page = "<nav><ul><li><a href=x>Menu</a></ul></nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article><footer>&copy; us</footer><a hre"
    assert page_text.main_texts([page, None, "", "<script>x</script>"], labeller) == ["A & B\none two three\nfour", "", "", ""]


def test_operators_take_empty_tables_and_clashing_columns(spark):
    schema = "doc_id long, text string, source string, bucket int, toxicity int, passages int, secrets int, personal_data int, copies int"
    empty = spark.createDataFrame([], schema)
    items = spark.createDataFrame([(1, "a passage of some length")], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (
        simhash.drop_near_duplicates(empty), secret_scan.scan_secrets(empty), personal_data.find_personal_data(empty),
        decontaminate.find_passages(empty, items), mixing.mix_sources(empty),
        token_files.read_documents(token_files.write_token_files(empty, path, 2)),
    ):
        assert out.count() == 0
    one = spark.createDataFrame([(1, "some words here", "a", 1, 2, 3, 4, 5, 6)], schema)
    assert mixing.mix_sources(one).columns == one.columns
    assert simhash.drop_near_duplicates(one).collect() == one.collect()
