"""URL verdicts and chat samples, on small rows made up for the tests."""

import hashlib

from visitlens.llm import chat, url_filter


def test_rules_and_parts(spark):
    urls = {
        1: "http://A.Example.org/es/1", 2: "https://x.org", 3: None, 4: "no scheme", 5: "http://b.example.org/en/12?x=/es/", 6: "http://notexample.org/es/",
        7: "http://shop.com/de/#/fr/", 8: "http://c.net/a/b/c/d/e/f/g/h/i/j", 9: "x://", 10: "http://org/\n/x",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labels = spark.createDataFrame([(8, True), (8, None), (77, True)], "page_id long, bad boolean")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, labels, url_filter.RULES).collect()}
    assert [found[i]["rule"] for i in urls] == ["example.org/es/", None, None, None, "example.org/en/1", "org/", "com/de/", None, None, "org/"]
    assert [found[i]["verdict"] for i in (1, 5, 6, 7)] == ["block", "block", "allow", "block"]
    assert (found[1]["host"], found[1]["path"], found[3]["host"], found[4]["path"]) == ("a.example.org", "/es/1", "", "")
    assert url_filter.judge_urls(pages.limit(0), labels).count() == 0


def test_bad_branch_is_told_apart(spark):
    rows = [(i, f"http://h.net/{'ads' if i % 2 else ['news', 'blog', 'wiki'][i % 3]}/{i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(0, 300, 3)], "page_id long, bad boolean")
    found = url_filter.judge_urls(pages, labels).collect()
    assert {(r["verdict"], r["template"]) for r in found if r["page_id"] % 2} == {("block", "/ads/*")}
    assert {r["verdict"] for r in found if r["page_id"] % 2 == 0} == {"allow"}


# Made-up turns, some with control strings in them.
TURNS = [(1, 0, "system", "be\\ brief <|text|>")]
TURNS += [(1, i, "user" if i % 2 else "assistant", f"<|end|> </s>[INST] {i}\\<| " + "w " * (i * 7 % 60)) for i in range(1, 90)]
TURNS += [(2, 0, "user\nx", None), (2, 0, "user\nx", None), (3, None, None, "long " * 300), (3, 5, "assistant", "")]


def test_round_trip_and_budget(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    samples = chat.format_conversations(table, budget=128, history=32)
    found = {r["conv_id"]: r for r in chat.conversation_digests(samples).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        said = "".join(f"{r}\n{t}\n" for r, t in own)
        learned = "".join(t for r, t in own if r == "assistant")
        got = found[conv]
        assert (got["n_turns"], got["loss_chars"]) == (len(own), len(learned))
        assert got["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    read = chat.read_turns(samples).where("conv_id = 1").orderBy("sample").collect()
    assert len(read) > 5 and all(r["turns"][0]["role"] == "system" for r in read) and any(r["repeated"] > 1 for r in read)
    assert all(sum(len(t["text"].split()) + 1 for t in r["turns"][r["repeated"] :]) <= 128 for r in read)
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_samples_fit_the_budget_with_system_turn_and_history(spark):
    # Made-up turns, also some without a conversation.
    rows = [(c, i, "system" if i == 0 else ["user", "assistant"][i % 2 == 0], "w " * (40 if i == 0 else 5 + 7 * i % 23)) for c in (1, None) for i in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    samples = chat.read_turns(chat.format_conversations(turns, budget=128, history=32)).collect()
    assert {r["conv_id"] for r in samples} == {1, None}
    assert max(sum(len(t["text"].split()) + 1 for t in r["turns"]) for r in samples) <= 128
    for conv in (1, None):
        own = sorted((r for r in samples if r["conv_id"] == conv), key=lambda r: r["sample"])
        assert [t["text"] for r in own for t in r["turns"][r["repeated"] :]] == [t for c, _, _, t in rows if c == conv]
        assert all(r["turns"][0]["role"] == "system" for r in own) and any(r["repeated"] > 1 for r in own)


def test_unlike_numbered_and_named_pages_stay_apart(spark):
    # Made-up pages: numbered ones are good, those with a name of their own are bad; deep in a path, too.
    name = lambda i: "".join(chr(103 + int(c)) for c in str(i))
    for begin in ("", "/a/b/c/d/e/f/g/h"):
        rows = [(i, f"http://h.net{begin}/{i if i % 2 else name(i)}") for i in range(800)]
        labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(0, 800) if i % 4 < 2], "page_id long, bad boolean")
        found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labels).collect()
        assert {(r["page_id"] % 2, r["verdict"]) for r in found} == {(1, "allow"), (0, "block")}
