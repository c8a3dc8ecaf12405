"""Document operators against plain Python versions, on small rows made up for the tests."""

import itertools
import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitlens.llm import decontaminate, language_model, licenses, mixing, personal_data, quality, secret_scan, similar_sets

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"w{i * i % 97} v{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a b c", "x " * 70, PROSE, PROSE, PROSE.replace("v30", "changed"), PROSE.upper(),
    "Line one here\nLine one here\n\n " + PROSE[:200], "é ß\u00a0word " * 30, "#*$ %&| <> " * 20, PROSE + " " + " ".join(f"u{i}" for i in range(3000)),
    "in the middle " + " ".join(PROSE.split()[20:45]) + " and after", "k1 k2 K3", "zz k1 k2 k3 zz",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ["b", "a", None][i % 3], None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_equal_brute_force(docs, none):
    def shingles(text):
        words = [w.lower() for w in SPACED.findall(text or "")]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    found = by_id(similar_sets.near_duplicates(docs))
    for i, own in enumerate(sets):
        assert found[i]["n_links"] == sum(bool(alike(own, other)) for j, other in enumerate(sets) if j != i)
    assert {found[i]["class_id"] for i in (6, 7, 8, 9)} == {6}
    assert found[0]["class_id"] == 0 and found[1]["class_id"] == 1 and found[13]["class_id"] == 13
    assert similar_sets.near_duplicates(none).count() == 0


def test_large_group_of_near_copies_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 16)
    words = PROSE.split()
    rows = [(i, " ".join([*words[: 3 + i], f"n{i}", *words[4 + i :]]), "", "", 0, "") for i in range(60)]
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for _, t, *_ in rows]
    wanted = sum(len(a & b) >= 0.8 * len(a | b) for a, b in itertools.permutations(sets, 2))
    assert {r["class_id"] for r in found} == {0}
    assert sum(r["n_links"] for r in found) >= 0.995 * wanted > 0
    assert sum(r["n_links"] for r in found) <= wanted


def test_large_groups_that_share_nearly_all_shingles_meet(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 16)
    page = lambda g: " ".join(f"g{g}w{k}" for k in range(60))
    rows = [(40 * g + i, f"{page(g)} {i}", "", "", 0, "") for g in range(40) for i in range(40)]
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r["class_id"] == r["doc_id"] // 40 * 40 and r["n_links"] == 39 for r in found)


def test_chain_of_revisions_is_one_class(spark):
    words = [f"w{k}" for k in range(600)]
    rows = [(i, " ".join(words[8 * i : 8 * i + 100]), "", "", 0, "") for i in range(60)]
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["class_id"] for r in found} == {0} and {r["n_links"] for r in found} == {1, 2}


def test_benchmark_hits_equal_brute_force(spark, docs, none):
    items = [(1, " ".join(PROSE.split()[25:40])), (2, "K1, k2; k3!"), (3, None), (4, ""), (5, "never seen at all"), (1, " ".join(PROSE.split()[25:40])), (10, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = by_id(decontaminate.contamination(docs, table))
    for i, text in enumerate(TEXTS):
        own, hit, ids = words(text), set(), set()
        for item, of in items:
            w = words(of)
            for window in {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} if w else ():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        ids.add(str(item))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"], found[i]["contaminated"]) == (len(own), len(hit), sorted(ids), bool(hit)), text
    assert decontaminate.contamination(none, table).count() == 0
    assert decontaminate.contamination(docs, table.limit(0)).where("contaminated").count() == 0


def test_text_measures_equal_brute_force(docs, none):
    found = by_id(quality.judge(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = SPACED.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        got = found[i]
        assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        ), text
        assert got["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality.judge(none).count() == 0


def test_page_furniture_is_rejected_and_copies_are_not(spark):
    menu = "\n".join(" ".join(f"menu{w}{k}" for k in range(9)) for w in "abcdefghij")
    own = lambda i: " ".join(f"t{i}x{k}" for k in range(60))
    rows = [(i, f"{menu}\n{own(i)}", "", "site", 0, "") for i in range(100)]
    rows += [(100 + i, "\n".join(f"line {own(900 + k)}" for k in range(9)) + f"\nedit {i}", "", "site", 0, "") for i in range(40)]
    rows += [(200, f"{menu}\n{own(1)}", "", "other", 0, "")]
    found = by_id(quality.judge(spark.createDataFrame(rows, SCHEMA), min_left=0.5))
    assert not any(found[i]["kept"] for i in range(100))
    assert all(found[i]["kept"] for i in range(100, 140)) and found[200]["kept"]


def test_furniture_is_counted_by_classes_of_near_copies(spark):
    name = lambda i: chr(97 + i // 26) + chr(97 + i % 26)  # digits don't tell lines apart
    own = lambda i: " ".join(f"t{name(i)}{name(k)}" for k in range(80))
    footer = " ".join(f"footer {w}" for w in "abcdefgh")
    rows = [(i, f"{own(0)} edit{i}\n{footer}", "", "site", 0, "") for i in range(1500)]
    rows += [(2000 + i, f"{own(1 + i)}\n{footer}", "", "site", 0, "") for i in range(30)]
    # Copies of one page with a few words of their own each: many hashes differ, yet it is one text.
    body = "\n".join(" ".join(f"{w}{chr(97 + k)}" for k in range(20)) for w in ("lorem", "ipsum", "dolor", "amet", "elit"))
    rows += [(3000 + i, f"{body}\n" + " ".join(f"n{i}k{k}" for k in range(8)), "", "blog", 0, "") for i in range(60)]
    found = by_id(quality.judge(spark.createDataFrame(rows, SCHEMA)))
    assert all(found[i]["chars_removed"] == len(footer) for i in [*range(1500), *range(2000, 2030)])
    assert all(found[3000 + i]["kept"] for i in range(60))


def test_apportionment_equals_highest_quotients(spark):
    shares = {1: 53.0, 2: 24.0, 3: 23.0, 4: 0.4, 5: 0.0, 6: 300.5}
    for seats in (0, 1, 3, 7, 100):
        votes = spark.createDataFrame([(0, k, v, seats) for k, v in shares.items()], "g int, key int, share double, seats int")
        wanted = Counter()
        for _ in range(seats):
            wanted[max(shares, key=lambda k: (shares[k] / (2 * wanted[k] + 1), -k))] += 1
        assert {r["key"]: r["quota"] for r in mixing.apportion(votes, "g").collect() if r["quota"]} == dict(wanted)


def test_mix_meets_targets(spark, docs, none):
    rows = [(i, "w " * (1 + i % 40), "", ["a", "b", "c", None][min(3, i % 50)], 0, "") for i in range(1500)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(table).collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    targets = {r["source"]: r["target"] for r in found}
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    assert targets["a"] == 3 * sizes["a"] and math.isclose(sum(targets.values()), sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 0.02 * t + 5 for s, t in targets.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(table.repartition(7)).collect()))
    assert mixing.mix(docs).count() == len(TEXTS) and mixing.mix(none).count() == 0


def test_small_source_meets_its_target_with_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 2000)
    rows = [(i, "w " * 120, "", "big", 0, "") for i in range(2000)] + [(5000 + i, "w " * 12, "", "small", 0, "") for i in range(1000)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in ("big", "small"):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * 126  # words of two blocks


def test_scores_follow_counts(spark, docs, none, monkeypatch):
    train = docs.where("doc_id % 2 = 0")
    tokens = lambda t: [w.lower() for w in SPACED.findall(t or "")] + [None]
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 2 == 0 for w in tokens(t))
    whole = by_id(language_model.score_texts(docs, train))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(TEXTS):
        own = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (whole[i]["n_tokens"], whole[i]["n_known"], whole[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(whole[i]["base_score"], base, rel_tol=1e-9) and whole[i]["score"] <= 0
    assert whole[7]["score"] > whole[7]["base_score"]  # a copy of a training text
    monkeypatch.setattr(language_model, "SLICE_BYTES", 20_000)
    sliced = by_id(language_model.score_texts(docs, train))
    assert all(math.isclose(sliced[i]["score"], whole[i]["score"], rel_tol=0.02) for i in sliced)
    assert all(math.isclose(sliced[i]["base_score"], whole[i]["base_score"], rel_tol=1e-9) for i in sliced)
    assert language_model.score_texts(docs, none).where("n_known > 0").count() == 0


def test_counts_travel_as_one_row_for_each_segment():
    texts = [" ".join(f"w{i * k % 997}" for k in range(300)) for i in range(200)] + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    rows = pa.Table.from_batches(language_model._count(2, 5)(iter([batch])))
    assert rows.num_rows == len(set(zip(rows["segment"].to_pylist(), rows["pair"].to_pylist()))) <= 2 * 2 * 5
    words = Counter(w for t in texts for w in [*(t or "").split(), None])
    counts = [n for r in rows.to_pylist() if not r["pair"] for n in r["n"]]
    assert sorted(counts) == sorted(words.values())
    assert sum(n for r in rows.to_pylist() if r["pair"] for n in r["n"]) == sum(counts)


def test_pairs_seen_once_count(spark):
    rows = [(1, "rare pair"), (2, "common " * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(language_model.score_texts(docs, docs))[1]
    share = lambda n: (n + 1) / (2004 + 4 + 1)
    # Each of the three pairs was seen once; the counts are those of "rare", "pair" and the end.
    assert math.isclose(found["score"], sum(math.log10((1 + 50 * share(n)) / (n + 50)) for n in (1, 1, 2)), rel_tol=1e-9)


def test_licenses_by_text_and_line(spark, none):
    mit = licenses.KNOWN[0][1]
    texts = {1: mit, 2: "Copyright (c) 2020 Nobody\n\n" + mit.upper().replace("COPYRIGHT HOLDERS", "copyright  owners"), 3: mit + " More.", 4: None, 5: "", 6: "A text.\nReleased under the MIT licence\nAll rights reserved"}
    texts[2] = texts[2].replace("copyright  owners", "copyright holders")
    rows = [(i, t, None, None, None, None) for i, t in texts.items()]
    known = licenses.known_licenses(spark)
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, SCHEMA), known))
    assert [found[i]["license"] for i in texts] == ["MIT", "MIT", None, None, None, None]
    assert found[6]["notices"] == ["MIT", "proprietary"] and found[4]["notices"] == []
    assert licenses.find_licenses(none, known).count() == 0


# Invented credentials: none of them opens anything.
DER = bytes.fromhex("3018" + "02010002080102030405060708" + "0409010203040506070809")
SSH = b"\0\0\0\x07ssh-rsa\0\0\0\x03\x01\0\x01\0\0\0\x10" + bytes(range(16))


def test_secrets_are_confirmed_by_structure(spark, docs, none):
    import base64

    token = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2ln"
    fake = "eyJub3RoaW5nIjoxMjM0NTY3ODkwfQ.eyJhIjoxfQ.c2ln"
    text = f"é PassWord = 'abc123' secret: ab token=x AKIA{'A' * 16} {'0a' * 12} {base64.b64encode(DER).decode()} {base64.b64encode(SSH).decode()} {DER.hex()} {token} {fake} MMMMMMMMMMMMMMMMMMMMMMMMMMMM"
    kinds = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.secrets_in(text)]
    assert ("assign", "PassWord = 'abc123") in kinds and ("access", "AKIA" + "A" * 16) in kinds and ("hex", "0a" * 12) in kinds
    assert [t for k, t in kinds if k == "token"] == [token]
    # The second one is a public key, which is no secret.
    assert [t for k, t in kinds if k == "key"] == [base64.b64encode(DER).decode(), DER.hex()]
    table = spark.createDataFrame([(1, text, None, None, None, None), (1, None, None, None, None, None)], SCHEMA)
    clean = [r["text"] for r in secret_scan.redact(table).collect()]
    assert None in clean and not any(s in (clean[0] or clean[1]) for s in ("abc123", "AKIA", token)) and fake in (clean[0] or clean[1])
    assert secret_scan.redact(docs).exceptAll(docs).count() == 0 and secret_scan.find_secrets(none).count() == 0


def test_personal_data_spans(spark, none):
    # Invented people: reserved domains, test card numbers and fictional phone numbers.
    text = "é a@b@c.example.com 10.0.0.300 10.0.0.30, 4111 1111 1111 1111; 4111111111111112; +1 (407) 555-0100 x.y@example.org."
    strict = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    plain = [m[0] for m in personal_data.EMAIL.finditer(text)]
    assert [t for k, t in strict if k == "email"] == plain == ["b@c.example.com", "x.y@example.org"]
    assert [t for k, t in strict if k != "email"] == ["10.0.0.30", "4111 1111 1111 1111", "+1 (407) 555-0100"]
    rows = [(i, f"call ({200 + i}) 555-01{i:02d} or so", None, None, None, None) for i in range(20)] + [(50 + i, f"total 12345678{i}.25", None, None, None, None) for i in range(20)]
    rows += [(90, None, None, None, None, None), (91, "", None, None, None, None)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)))
    assert sum(len(found[i]["added"]) for i in range(20)) >= 16 and not any(found[i]["added"] for i in range(50, 70))
    assert found[90]["sure"] == [] and personal_data.find_personal_data(none).count() == 0



def test_quality_rules_ignore_columns_named_like_their_own(spark):
    docs = spark.createDataFrame([(1, "s", " ".join(f"w{k}" for k in range(60)))], "doc_id long, source string, text string")
    extra = {name: F.lit("x") for name in ["words", "raw", "runs", "at", "lines", "gists", "line_chars", "row_id", "chars_removed", "kept", "n_words"]}
    plain, named = quality.judge(docs), quality.judge(docs.withColumns(extra))
    assert named.select(plain.columns).collect() == plain.collect()


def test_mix_and_benchmark_hits_keep_columns_named_like_their_own(spark, docs):
    extra = {name: F.lit("x") for name in ["words", "total", "covered", "found_ids", "text_key", "of", "part", "shard", "first", "end", "a.b"]}
    items = spark.createDataFrame([(1, "k1 k2 k3")], "item_id long, text string")
    for judge in (mixing.mix, lambda table: decontaminate.contamination(table, items)):
        plain, named = judge(docs), judge(docs.withColumns(extra))
        assert sorted(map(str, named.select(plain.columns).collect())) == sorted(map(str, plain.collect()))
        assert {tuple(r) for r in named.select(*[f"`{c}`" for c in extra]).distinct().collect()} == {("x",) * len(extra)}
