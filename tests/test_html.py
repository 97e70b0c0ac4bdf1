"""The one-pass tokenizer builds the same tree as the standard library tokenizer, and pages
outside its grammar are read by the standard one. All markup here is made up for the test."""

import pytest

from regframe.operators import html as H


def _dump(root):
    out = []

    def walk(e):
        out.append(("<", e.tag, tuple(sorted(e.attrs.items()))))
        for c in e.children:
            if c.__class__ is str:
                if out and isinstance(out[-1], str):
                    out[-1] += c
                else:
                    out.append(c)
            else:
                walk(c)
        out.append((">",))

    walk(root)
    return out


def _standard(html):
    b = H._TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


WELL_FORMED = [
    '<html><body><span id="a_TaxID">12&nbsp;34 &amp; <b>5</b></span></body></html>',
    "<DIV CLASS='rgWrap rgInfoPart'>Page <strong>1</strong> of 9, items</DIV>",
    '<table id="t"><thead><tr><th>h</th></tr><tbody><tr id="r"><td>x</td></tr></tbody></thead></table>',
    '<head><script>var s = "<span id=x_TaxID>in script</span>";</script></head><p>after</p>',
    '<style type="text/css">td > span { color: red }</STYLE ><span id="s">styled</span>',
    '<!-- <span id="old_LicenseeName">commented</span> --><span id="new_LicenseeName">live</span>',
    '<!DOCTYPE html><input type="image" src="/i/icon_view.png" disabled/><br><br />tail',
    '<span id="a" id="b" hidden>dup</span></td></span></div>stray ends',
    '<ul><li>one<li>two</ul><template><span id="t_TaxID">hidden</span></template>',
    '<ruby>kan<rt>reading</rt><rp>(</rp></ruby><a title="x &lt; y" data-x=\'q\'>link</a>',
    "text only &#3652;&#x0E21; &copy",
    "<p>one<br>two</br>three<input>four</input></p>",
    "<B>other case</b><i>space</i ><u>1 &lt; 2</u><td>text<b>x</b></td><em></em><span/>after</span>",
    "<template>hidden</template><rt>too</rt><rt>a<b>b</b></rt><script>x</script><STYLE>y</style>shown",
]

OUTSIDE_GRAMMAR = [
    "<td width=10>unquoted</td>",
    "a < b and <span id='x'>y</span>",
    '<span id="x">cut off</sp',
    '<span id="x"',
    "<!-- never closed <span>x</span>",
    "<script>never closed <span id=x>",
    "<![CDATA[raw]]><b>x</b>",
]


@pytest.mark.parametrize("html", WELL_FORMED)
def test_one_pass_tree_equals_standard_tree(html):
    tree = H._fast_tree(html)
    assert tree is not None
    assert _dump(tree.root) == _dump(_standard(html))


@pytest.mark.parametrize("html", OUTSIDE_GRAMMAR)
def test_pages_outside_the_grammar_fall_back(html):
    assert H._fast_tree(html) is None
    page = H.Page(html)
    assert _dump(page.root) == _dump(_standard(html))


def test_page_lookups_agree_between_tokenizers():
    html = WELL_FORMED[0] + WELL_FORMED[2] + WELL_FORMED[3] + WELL_FORMED[5]
    fast = H.Page(html)
    slow = H._TreeBuilder()
    slow.feed(html)
    slow.close()
    assert fast.span_texts(["TaxID", "LicenseeName", "Missing"]) == ["12\xa034 & 5", "live", None]
    assert [t.attrs.get("id") for t in fast.tables] == [t.attrs.get("id") for t in slow.tables]


def test_deeply_nested_page_is_read():
    # Made-up markup: 5,000 unclosed bold tags inside one span, past Python's recursion limit.
    html = '<span id="x_TaxID">' + "<b>1" * 5000 + "</span><table id=\"t\"><tbody><tr id=\"r\"><td>c</td></tr></tbody></table>"
    page = H.Page(html)
    assert page.span_texts(["TaxID"]) == ["1" * 5000]
    assert len(page.root.descendants("b")) == 5000


def test_span_lookup_takes_the_first_span_whose_id_holds_the_fragment():
    # Made-up ids: a longer fragment first, an id-less span, an empty id and a repeated id.
    # Spans without an id never match; an empty fragment is held by the first id there is.
    html = ('<span>none</span><span id="">empty</span><span id="a_TaxID2">second tax</span>'
            '<span id="a_TaxID">tax</span><span id="b_TaxID">again</span><span id="x_SCODDate">s</span>')
    page = H.Page(html)
    assert page.span_texts(["TaxID", "TaxID2", "CODDate", "Nope", "", "a\0b"]) == [
        "second tax", "second tax", "s", None, "second tax", None
    ]


def test_attributes_are_read_only_when_asked_for(monkeypatch):
    # Made-up markup: a grid of two rows whose cells carry attributes that no lookup needs.
    row = '<tr id="r%d"><td class="c" title="t"><span id="x_lblName">n%d</span></td></tr>'
    html = '<div class="d"><table id="x_Grid"><tbody>' + row % (1, 1) + row % (2, 2) + "</tbody></table></div>"
    read, attributes = [], H._attr_dict
    monkeypatch.setattr(H, "_attr_dict", lambda markup: read.append(markup.split("=")[0].strip()) or attributes(markup))
    page = H.Page(html)
    assert read == []
    assert page.keyed_grid("Grid", ["lblName"]) == [["n1"], ["n2"]]
    assert page.span_texts([]) == page.named_texts([]) == []
    assert read == ["id"] * 5


def test_whole_names_in_odd_ids():
    # Made-up ids: near misses before the right span, none, an empty one, and one with a null character.
    html = ('<span>0</span><span id="">1</span><span id="xTaxID">2</span><span id="a_TaxID\0b">3</span>'
            '<span id="a_lblTaxID">4</span><span id="TaxID">5</span><span id="a_taxid">6</span>')
    assert H.Page(html).named_texts(["TaxID", "taxid", "ID", "b", "lblTaxID", ""]) == ["4", "6", None, None, "4", "0"]
