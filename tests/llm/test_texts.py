"""Operators on texts against brute force, the tokenizers library and exact round trips.

All texts, turns and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from rollwise.llm import bpe, chat, components, mixing, quality, simhash, spill, suffix_dedup, suffix_sort, token_files, toxicity

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\n and\ttabs ", "naïve café 日本語 🙂", "<|endoftext|> inside<|endoftext|>", "x" * 5000, "ab " * 3000, "it's 1234 O'Neil'll !!?", "́e 　  x"]


def rows(texts):
    return [(i, t, None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(rows(ODD_TEXTS), DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_bpe_equals_the_library_and_round_trips(spark, odd_docs, no_docs):
    path, model = tokenizer("byte_bpe_50k.json")
    docs = odd_docs.withColumnRenamed("source", "ids")  # a clashing column is replaced
    for _, text, ids, back in bpe.decode(bpe.encode(docs, path), path, text="back").select("doc_id", "text", "ids", "back").collect():
        assert ids == model.encode(text or "", add_special_tokens=False).ids
        assert back == (text or "")
    assert bpe.encode(no_docs, path).count() == 0


def test_long_words_merge_like_short_ones(monkeypatch):
    words = bpe.Vocabulary(bpe.read_text(tokenizer("byte_bpe_50k.json")[0]))
    found = words.encode_words(["thethethe", "aaaaaaa", " inging"])
    monkeypatch.setattr(bpe, "SHORT_WORD", 1)
    assert words.encode_words(["thethethe", "aaaaaaa", " inging"]) == found


def test_encoding_with_a_check_equals_both_steps(spark, odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    steps = bpe.decode(bpe.encode(odd_docs, file), file, text="decoded").collect()
    checked = bpe.encode_checked(odd_docs, file).collect()
    assert [(r.ids, r.decoded == (r.text or "")) for r in steps] == [(r.ids, r.decodes) for r in checked]


def test_encoder_forgets_long_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = bpe.Encoder(bpe.Vocabulary(f.read()))
    encoder.encode_all(["short " + "long" * 100])
    encoder.encode_all(["next"])
    assert max(map(len, [*encoder, *encoder.known])) <= bpe.LONGEST + 1


def test_token_files_read_back(spark, odd_docs, no_docs, tmp_path):
    path, model = tokenizer("word_bpe_49k.json")
    folder = f"file://{tmp_path}/files"
    manifest = token_files.write_token_files(odd_docs, path, folder, 2)
    found, start = token_files.read_token_files(manifest, folder).orderBy("doc_id").collect(), 0
    for row, text in zip(found, ODD_TEXTS, strict=True):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    name = manifest.orderBy("first_key").first()
    file = token_files.TokenFile(*(lambda fs, p: (fs, f"{p}/{name.file}"))(*spill.open_folder(folder)))
    assert file.get(name.first_key)[-1] == 2
    assert file.get(10**12) is None
    empty = token_files.write_token_files(no_docs, path, f"file://{tmp_path}/none", 2)
    assert token_files.read_token_files(empty, f"file://{tmp_path}/none").count() == 0


def test_token_encoder_runs_in_a_worker_without_the_library(tmp_path):
    (tmp_path / "f").write_bytes(cloudpickle.dumps(token_files.worker_encoder))
    code = """
import pickle, sys
make, source = pickle.load(open("f", "rb")), open(sys.argv[1], encoding="utf-8").read()
assert make(source, "<u2") is pickle.load(open("f", "rb"))(source, "<u2")
print(len(b"".join(make(source, "<u2").encode_all(["some words"]))), "rollwise" in sys.modules)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, tokenizer("word_bpe_49k.json")[0]], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout.split()[1:] == ["False"] and int(done.stdout.split()[0]) >= 4, done.stderr


def test_quality_of_a_long_text_does_not_depend_on_its_division(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "many words, one text. " * 3000), (2, ""), (3, None), (4, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "STEPS", 30)
    model = quality.train_quality(docs, labels)
    whole = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    monkeypatch.setattr(quality, "AT_ONCE", 7)
    assert {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()} == pytest.approx(whole, abs=1e-5)


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    index = token_files.KeyIndex.build(keys, np.arange(len(keys)))
    assert (np.sort(index.slots(keys)) == np.arange(len(keys))).all()
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 1)[~np.isin(keys + 1, keys)] >= 0).mean() < 1e-3


def first_occurrence_only(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        hit = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                hit[a : a + length] = True
            seen.add(data[a : a + length])
        out[i] = (np.frombuffer(data, np.uint8)[~hit].tobytes(), int(hit.sum()), int((np.diff(hit.astype(int), prepend=0) == 1).sum()))
    return out


def test_suffix_dedup_equals_brute_force(spark, no_docs):
    random.seed(5)
    words = ["tin", "ore", "salt", "the", "of", "ännu", "x"]
    passage = " ".join(random.choices(words, k=90))
    texts = [" ".join(random.choices(words, k=k)) for k in (5, 80, 300, 200)]
    texts += [texts[2], None, "", passage, texts[1] + passage + texts[3][:150], "y" * 700, "abc" * 90, passage[40:260] + "zz" + passage, texts[3][90:]]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows(texts), DOCS)).select("doc_id", "kept.*").collect()
    assert {r[0]: (bytes(r[1]), r[2], r[3]) for r in found} == first_occurrence_only(texts, 100)
    twice = spark.createDataFrame([(1, passage, "a")] * 2 + [(None, passage, "a")], DOCS)
    assert [r[0] for r in suffix_dedup.remove_repeats(twice).select("kept.n_removed").collect()] == [0, 0, 0]
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_suffix_dedup_divides_a_passage_that_many_documents_share(spark, monkeypatch):
    random.seed(6)
    own = lambda n: "".join(random.choices("abcdefgh ", k=n))
    passage = own(300)
    texts = [own(120) + passage + own(120) if i % 3 else own(250) for i in range(900)]
    sort = suffix_dedup.repeat_groups

    def small_sort(data, *rest):
        assert len(data) < 40_000
        return sort(data, *rest)

    monkeypatch.setattr(suffix_dedup, "repeat_groups", small_sort)
    monkeypatch.setattr(suffix_dedup, "BUCKET", 1 << 12)
    monkeypatch.setattr(suffix_dedup, "COMMON", 50, raising=False)
    monkeypatch.setattr(suffix_dedup, "STRINGS", 2000, raising=False)
    docs = spark.createDataFrame(rows(texts)[::-1], DOCS).repartition(7)
    found = suffix_dedup.remove_repeats(docs).select("doc_id", "kept.*").collect()
    assert {r[0]: (bytes(r[1]), r[2], r[3]) for r in found} == first_occurrence_only(texts, 100)


def test_suffix_dedup_sorts_only_runs_that_differ(spark, monkeypatch):
    random.seed(7)
    texts = ["".join(random.choices("abcdefgh ", k=600)) for _ in range(20)] * 2

    def no_sort(*_):
        raise AssertionError("copies need no sorting")

    monkeypatch.setattr(suffix_dedup, "repeat_groups", no_sort)
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows(texts), DOCS).repartitionByRange(2, "doc_id")).select("doc_id", "kept.*").collect()
    assert {r[0]: (bytes(r[1]), r[2], r[3]) for r in found} == first_occurrence_only(texts, 100)


def test_hashes_that_occur_once_are_not_marked_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SLOTS", 8)
    random.seed(8)
    docs = [(i, "".join(random.choices("abcdefgh ", k=5000)).encode()) for i in range(30)]
    flags, n, common, in_common = suffix_dedup.repeated_hashes(spark.createDataFrame(docs, "doc_id long, text binary"), 100)
    assert (len(flags), any(flags), n, len(common), in_common) == (suffix_dedup.RANGES, False, 0, 0, 0)
    assert suffix_dedup.repeated_hashes(spark.createDataFrame(docs + [(30, docs[3][1])], "doc_id long, text binary"), 100)[1] > 200


def test_earliest_strings_hold_no_more_than_their_room(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HELD", 40)
    strings, out = suffix_dedup.EarliestStrings(), []
    for doc in reversed(range(30)):
        strings.add(b"shared" + bytes(range(8 * doc, 8 * doc + 8)), doc, 0, 6)
        if len(strings.places) >= 40:
            out += strings.take(False).items()
    out += strings.take(True).items()
    assert [place for string, place in out if string == b"shared"] == [(0, 0)]
    assert {doc for doc, start in strings.take_repeats().tolist() if start == 0} == set(range(1, 30))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abc", min_size=1, max_size=80))
def test_suffix_order(tmp_path_factory, text):
    data = np.frombuffer(text.encode(), np.uint8)
    folder, up = str(tmp_path_factory.getbasetemp()), suffix_sort.rising(data)
    order = np.concatenate(list(suffix_sort.induce(data, up, suffix_sort.anchor_order(data, up, 90, folder, 1 << 20), folder, 1 << 20)))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_queues_overflow_to_files_and_leave_none(tmp_path):
    data = np.random.default_rng(2).integers(97, 100, 60_000).astype(np.uint8)
    up = suffix_sort.rising(data)
    orders = [np.concatenate(list(suffix_sort.induce(data, up, suffix_sort.anchor_order(data, up, 60, str(tmp_path), limit), str(tmp_path), limit))) for limit in (1 << 30, 1000)]
    assert (orders[0] == orders[1]).all()
    assert not list(tmp_path.iterdir())


def plain_simhash(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group", [1 << 15, 8])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)
    random.seed(4)
    base = random.choices(["red", "Blue", "fish", "runs", "home", "late", "again"], k=400)
    texts = [None, "", "\t", "one two", "ONE two"]
    for _ in range(60):
        base[random.randrange(400)] = "new" + str(random.randrange(99))
        texts.append(" ".join(base))
    texts += [" ".join(random.choices(base, k=50)) for _ in range(20)]
    prints = [plain_simhash(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = simhash.near_duplicates(spark.createDataFrame(rows(texts), DOCS)).orderBy("doc_id").collect()
    assert [r.fingerprint % 2**64 for r in found] == prints
    assert [r.component_id for r in found] == label
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(7, 7), (101, 100), (100, 101)]
    found = dict(components.connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_block_quotas_go_to_the_highest_quotients(spark):
    random.seed(9)
    cells = [(s, f"o{i}", random.random() * 900) for s in range(4) for i in range(random.randrange(1, 9))] + [(9, None, 0.0)]
    found = {(r.shard, r.source): r.quota for r in mixing.block_quotas(spark.createDataFrame(cells, "shard int, source string, votes double"), 16).collect()}
    for shard in {c[0] for c in cells}:
        votes = {o: v for s, o, v in cells if s == shard}
        queue, won = [(-v, str(o), o) for o, v in votes.items()], dict.fromkeys(votes, 0)
        heapq.heapify(queue)
        for _ in range(int(sum(votes.values()) / 16 + 0.5)):
            _, name, o = heapq.heappop(queue)
            won[o] += 1
            heapq.heappush(queue, (-votes[o] / (2 * won[o] + 1), name, o))
        assert {o: found[shard, o] for o in votes} == won


def test_mix_meets_targets_and_repeats_itself(spark, odd_docs, no_docs):
    random.seed(6)
    docs = spark.createDataFrame([(i, "w " * random.randrange(400), random.choice(["a", "b", "b", "b", None])) for i in range(900)], DOCS)
    mixed = mixing.mix(docs, shard_words=20_000).orderBy("doc_id").collect()
    assert mixed == mixing.mix(docs.repartition(5), shard_words=20_000).orderBy("doc_id").collect()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    for source, target in targets.items():
        assert sum(r.taken for r in mixed if r.source == source) == pytest.approx(target, rel=0.01)
        assert target <= 2 * sum(r.size for r in mixed if r.source == source)
    emitted = mixing.mixed_documents(docs, shard_words=20_000)
    assert emitted.columns == docs.columns
    assert sum(len(r.text.split()) for r in emitted.collect()) == sum(r.taken for r in mixed)
    assert mixing.mix(odd_docs).count() == len(ODD_TEXTS)
    assert mixing.mix(no_docs).count() == 0


def test_small_sources_keep_their_target_among_many_shards(spark):
    rng = random.Random(2)
    docs = [(i, "w " * 40, "large") for i in range(5000)] + [(9000 + i, "w " * rng.randint(20, 60), "small") for i in range(10)]
    mixed = mixing.mix(spark.createDataFrame(docs, DOCS), weights=(3, 3), shard_words=1000, source_words=400).collect()
    for source in ("large", "small"):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(16, 0.01 * own[0].target)


def test_mixed_documents_keep_whole_texts_and_rows_with_no_id_of_their_own(spark):
    rows = [(None, "one\ntwo  three", "a", 1), (None, "four", "a", 2), (7, "five\n\nsix", "a", 3), (7, "seven", "a", 4), (7, "seven", "a", 4), (8, None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    whole = mixing.mixed_documents(docs, share=2.0, whole=True).collect()
    assert sorted(map(tuple, whole), key=repr) == sorted([r for r in rows[:5] for _ in range(2)], key=repr)
    cut = {r.text for r in mixing.mixed_documents(docs, share=0.6, block=1).collect()}
    assert cut and all(any(part in (r[1] or "") for r in rows) for part in cut)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="<>/s[]INT\\ a", max_size=30), min_size=1, max_size=20))
def test_control_strings_are_escaped_reversibly(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(chat.F.col("t")).alias("e"))
    for text, escaped, back in df.select("t", "e", chat.unescape(chat.F.col("e"))).collect():
        assert back == text
        assert not any(mark in escaped for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def plain_windows(turns, budget, history):
    """Windows of one conversation as (places repeated, places new), by the rules in plain Python."""
    cost = [-(-len(t) // 4) + 4 for _, t in turns]
    found, at = [], 0
    while at < len(turns):
        system = max((i for i in range(at) if turns[i][0] == "system"), default=None)
        again = [] if system is None or turns[at][0] == "system" else [system]
        low, room = at, min(history, budget - sum(cost[i] for i in again) - cost[at])
        while turns[at][0] != "system" and low > (0 if system is None else system + 1) and sum(cost[low - 1 : at]) <= room:
            low -= 1
        again += range(low, at)
        end = at + 1
        while end < len(turns) and sum(cost[i] for i in again) + sum(cost[at : end + 1]) <= budget:
            end += 1
        found.append((again, list(range(at, end))))
        at = end
    return found


def made_up_turns(seed):
    """Turns made up for the test, some of them system turns, empty or longer than a window."""
    rng = random.Random(seed)
    return [("system" if rng.random() < 0.05 else "user" if i % 2 else "assistant", rng.choice(["ok </s>", "", "turn "]) * rng.choice([1, 7, 30, 30, 200])) for i in range(90)]


def test_chat_windows_are_filled_up_to_the_budget(spark):
    talks = {c: made_up_turns(c) for c in range(6)}
    talks[6] = [("user", "x" * 380)] * 90
    df = spark.createDataFrame([(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = {c: [] for c in talks}
    for w in chat.format_windows(df, budget=300, history=80).orderBy("conv_id", "window").collect():
        found[w.conv_id].append(([s.pos - 1 for s in w.spans if s.repeated], [s.pos - 1 for s in w.spans if not s.repeated]))
        assert not any(s.loss for s in w.spans if s.repeated)
    for c in talks:
        assert found[c] == plain_windows(talks[c], 300, 80)


def test_sections_of_a_long_conversation_keep_context_and_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "SECTION", 2)
    turns = [("system", "be brief"), *(t for t in made_up_turns(9) if t[0] != "system")]
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    cost, seen = [-(-len(t) // 4) + 4 for _, t in turns], []
    windows = chat.format_windows(df, budget=300, history=80).orderBy("window").collect()
    for w in windows:
        again, new = [s.pos - 1 for s in w.spans if s.repeated], [s.pos - 1 for s in w.spans if not s.repeated]
        assert (again + new)[0] == 0  # the system turn stays
        assert again[1:] == list(range(new[0] - len(again[1:]), new[0]))
        room = min(80, 300 - cost[0] - cost[new[0]])
        assert new[0] - len(again[1:]) <= 1 or sum(cost[new[0] - len(again[1:]) - 1 : new[0]]) > room
        assert sum(cost[i] for i in again + new) <= 300 or len(again + new) <= 2
        seen += new
    assert seen == list(range(len(turns))) and len(windows) > len(plain_windows(turns, 300, 80))


def test_chat_digests(spark):
    turns = [(1, 0, "system", "be brief"), *((1, i, "user" if i % 2 else "assistant", f"turn {i} </s>" * (i % 7)) for i in range(1, 900)), (2, None, None, None), (2, None, None, None), (2, 0, "user", "hi"), (None, 5, "assistant", "x" * 30000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(df).collect()
    for digest in chat.format_digests(df).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == digest.conv_id]
        targets = "".join(t for r, t in own if r == "assistant")
        assert digest.n_turns == len(own)
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (digest.loss_chars, digest.loss_sha256) == (len(targets), hashlib.sha256(targets.encode()).hexdigest())
        assert digest.formatted_chars == sum(len(w.formatted) for w in windows if w.conv_id == digest.conv_id)
    assert chat.format_digests(df).count() == 3
    assert chat.format_digests(df.limit(0)).count() == 0


@pytest.mark.parametrize(("module", "label", "train", "score"), [(toxicity, "toxic", toxicity.train_toxicity, toxicity.toxicity_scores), (quality, "quality", quality.train_quality, quality.quality_scores)])
def test_classifiers_learn_from_labels(spark, monkeypatch, module, label, train, score):
    random.seed(8)
    words = [f"{a}{b}" for a in "mnprst" for b in ("ane", "ilo", "ute", "ord")]
    data = [(i, " ".join(random.choices(words, k=60) + ["grok!! zap%%"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(500)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data] + [(3, None), (9999, 1)], f"doc_id long, {label} int")
    if module is quality:
        monkeypatch.setattr(quality, "STEPS", 300)
    held = [i for i in range(500) if zlib.crc32(str(i).encode()) % (4 if module is toxicity else 5) == (2 if module is toxicity else 0)]
    scores = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in held)
    odd = score(spark.createDataFrame(rows(ODD_TEXTS), DOCS), train(docs, labels)).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert score(docs.limit(1), train(docs, labels.limit(0))).count() == 1
