"""Line removal against a plain count over made-up pages."""

from regframe.llm.boilerplate import drop_boilerplate

SCHEMA = "doc_id bigint, text string, source string, n_removed string, host string"


def plain(rows, ratio):
    pages, counts = {}, {}
    for text, host in {(text, source or "") for _, text, source in rows if text is not None}:
        pages[host] = pages.get(host, 0) + 1
        for line in {x.strip(" \t\r") for x in text.split("\n")} - {""}:
            counts[host, line] = counts.get((host, line), 0) + 1
    out = {}
    for doc, text, source in rows:
        host, lines = source or "", (text or "").split("\n")
        kept = [x for x in lines if not (counts.get((host, x.strip(" \t\r")), 0) > 1 and counts[host, x.strip(" \t\r")] > ratio * pages[host])]
        out[doc] = (text, 0) if text is None else ("\n".join(kept), len(lines) - len(kept))
    return out


def test_matches_a_plain_count(spark):
    rows = []
    for i in range(60):
        source = [None, "a", "a", "b"][i % 4]
        body = f"page {i} tells its own story in a line of some length\n\nand another {i * 7}"
        text = f" Menu | Home \n{body}\nAll rights" if i % 3 else f"{body}\nAll rights\n Menu | Home"
        rows.append((i, text, source))
    rows += [(60, None, "a"), (61, "", "a"), (62, "Menu | Home\r\n\tAll rights\r\n\r", "a"), (63, "x" * 50_000, "b"), (64, "x" * 50_000, "b")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = drop_boilerplate(docs, ratio=0.3)
    assert got.columns == ["doc_id", "text", "source", "host", "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == plain(rows, 0.3)
    assert drop_boilerplate(docs.limit(0)).collect() == []


def test_the_share_of_pages_decides_on_hosts_of_any_size(spark):
    rows = []
    for pages in (1, 4, 50, 600):  # made-up hosts with a menu on every page and a notice on one of 25
        for i in range(pages):
            notice = "Closed on Monday\n" if i % 25 == 1 else ""
            rows.append((len(rows), f"Menu\n{notice}page {i} tells a story of its own, and at some length", str(pages)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text.split("\n") for r in drop_boilerplate(docs).collect()}
    assert {i: len(lines) for i, lines in got.items() if len(lines) > 1} == {0: 2, 2: 2}


def test_short_pages_lose_their_menu_and_copies_keep_their_content(spark):
    menu = "Home | News | Contact | Imprint | Privacy"
    rows = [(i, f"{menu}\nstory {i}", "a") for i in range(20)] + [(i, f"{menu}\nthe same story", "a") for i in range(20, 40)]
    docs = spark.createDataFrame([*rows, (40, menu, "a")], "doc_id bigint, text string, source string")
    expected = {i: text.removeprefix(menu).strip() for i, text, _ in [*rows, (40, menu, "a")]}
    assert {r.doc_id: r.text for r in drop_boilerplate(docs).collect()} == expected


def test_changed_copies_keep_their_story_and_lose_the_menu(spark):
    rows = []
    for host, others, copies in (("small", 30, 2), ("tiny", 0, 2), ("large", 400, 150)):  # made-up hosts
        menu = f"Home | News | {host}\nContact | Imprint"
        rows += [(f"{menu}\n{host} page {i} tells a story of its own, and at some length", host, None) for i in range(others)]
        story = [f"line {k} of the long story that copies on {host} share" for k in range(20)]
        for i in range(copies):
            text = "\n".join([*story[: i % 20], f"changed in copy {i}", *story[i % 20 + 1 :]])
            rows.append((f"{menu}\n{text}" if others else text, host, text))
    docs = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert all("Home" not in text and "Imprint" not in text for text in got.values())
    assert {i: got[i] for i, r in enumerate(rows) if r[2]} == {i: r[2] for i, r in enumerate(rows) if r[2]}
