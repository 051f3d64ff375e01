"""Page parsing and record extraction, on hand-written ticket pages."""

import pytest

from pagemetrics.functions.html import MissingLabel, page_matches, page_records

TICKET_PAGE = """<article class="show-tickets"><div class="ticket-details">
  <div class="ticketing-column"><h2>Members’ price</h2><div class="ticketing-card">
    <div><p class="date">Tuesday 20 May</p><ul>
      <li class="item"><div>All day</div><div class="item-value">£120.50</div></li>
      <li class="item"><div>Half day</div><div class="item-value">Sold out</div></li>
    </ul></div>
    <div><p class="date">Wednesday 21 May</p><ul>
      <li class="item"><div>All day</div><div class="item-value">&#163;99</div></li>
    </ul></div>
  </div></div>
  <div class="ticketing-column"><h2>Public price</h2><div class="ticketing-card">
    <div><p class="date">Friday 23 May</p><ul>
      <li class="item"><div>3.30pm - 8pm</div><div class="item-value">€48.85</div></li>
    </ul></div>
  </div></div>
</div></article>"""

FIRST_ITEM = '<li class="item"><div>All day</div><div class="item-value">£120.50</div></li>'


def test_ticket_page_gives_four_records():
    assert page_records(TICKET_PAGE) == [
        ("Members’ price", "Tuesday 20 May", "All day", "£120.50"),
        ("Members’ price", "Tuesday 20 May", "Half day", "Sold out"),
        ("Members’ price", "Wednesday 21 May", "All day", "£99"),
        ("Public price", "Friday 23 May", "3.30pm - 8pm", "€48.85"),
    ]


@pytest.mark.parametrize(
    "old,new",
    [('class="ticketing-column"', 'class="x"'), ('class="date"', 'class="x"'), ('class="item"', 'class="x"')],
)
def test_missing_markup_gives_nothing(old, new):
    assert page_records(TICKET_PAGE.replace(old, new)) == []


def test_no_label_gives_empty_type():
    page = TICKET_PAGE.replace("<h2>Members’ price</h2>", "")
    assert page_records(page)[0][0] == ""


def test_two_labels_join():
    page = TICKET_PAGE.replace("<h2>Members’ price</h2>", "<h2>A</h2><h2>B</h2>")
    assert page_records(page)[0][0] == "A B"


def test_two_dates_repeat_items():
    page = TICKET_PAGE.replace('<p class="date">Tuesday 20 May</p>', '<p class="date">Tue</p><p class="date">Wed</p>')
    recs = page_records(page)
    assert [r[1] for r in recs[:4]] == ["Tue Wed"] * 4
    assert [r[2] for r in recs[:4]] == ["All day", "Half day", "All day", "Half day"]


def test_date_wrapped_alone_gives_no_records_for_it():
    page = TICKET_PAGE.replace('<p class="date">Friday 23 May</p>', '<span><p class="date">Friday 23 May</p></span>')
    assert all(r[0] != "Public price" for r in page_records(page))


def test_item_without_label_fails_the_page():
    page = TICKET_PAGE.replace(
        '<li class="item"><div>Half day</div><div class="item-value">Sold out</div></li>',
        '<li class="item"><span>Half day</span></li>',
    )
    with pytest.raises(MissingLabel):
        page_records(page)


def test_item_that_is_a_div_labels_itself():
    page = TICKET_PAGE.replace(FIRST_ITEM, FIRST_ITEM.replace("<li", "<div").replace("</li>", "</div>"))
    assert page_records(page)[0][2] == "All day £120.50"


def test_values_and_classes():
    assert page_records(TICKET_PAGE.replace('<div class="item-value">£120.50</div>', ""))[0][3] == ""
    two = TICKET_PAGE.replace('<div class="item-value">£120.50</div>', '<div class="item-value">£10</div><b class="item-value">£20</b>')
    assert page_records(two)[0][3] == "£10 £20"
    featured = TICKET_PAGE.replace('<li class="item"><div>All day', '<li class="item featured"><div>All day', 1)
    assert len(page_records(featured)) == 4


def test_markup_in_comments_and_scripts_is_ignored():
    hidden = '<!-- <div class="ticketing-column"><h2>Old</h2></div> --><script>var s = "<div class=\\"ticketing-column\\">";</script>'
    assert page_records(hidden + TICKET_PAGE) == page_records(TICKET_PAGE)


def test_text_rules():
    html = "<ul><li>a&nbsp;&amp;\n  b<br>c</li><li><span>x</span><span>y</span><div>z</div></li></ul>"
    assert page_matches(html, "li") == [("li", "a & b c"), ("li", "xy z")]


def test_implied_end_tags():
    html = "<ul><li>one<li>two<ul><li>three</ul></ul><p>x<p>y<div>z</div>"
    assert [t for _, t in page_matches(html, "li")] == ["one", "two three", "three"]
    assert [t for _, t in page_matches(html, "p")] == ["x", "y"]
    assert [t for _, t in page_matches(html, "LI")] == ["one", "two three", "three"]
