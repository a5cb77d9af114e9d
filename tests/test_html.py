from hirescope.operators import html


# Markup below is made up for the test: a card page with an unclosed tag, a
# comment, a script holding "</p>", entities and a card missing fields.
CARDS = """<html><head><script>document.write("</p>");</script></head><body>
<!-- comment <div class="job-list-item"> -->
<div class="job-list-item"><a class="overlay-link ab-trigger" href="https://b.example/job/1/"></a>
<h6>  Senior &amp; Lead
</h6><div><span>Acme &amp; Co</span></div><span class="badge">Sofia</span>
<span class="date date-with-icon"> 5 май. </span>
<span class="badge blue has-hidden-text has-tooltip">3000 - 4500 лв. net</span><p>unclosed
</div>
<div class="job-list-item"><h6>No Fields</h6>
<span class="badge blue has-hidden-text has-tooltip">от 2500 лв. бруто</span></div>
</body></html>"""


def test_job_cards():
    cards = html.job_cards(html.parse(CARDS))
    assert cards[0] == ("Senior & Lead", "Acme & Co", "Sofia", "5 май.", "3000 - 4500 ", "https://b.example/job/1/")
    # The salary badge stands in for a missing location badge; the first span is the company.
    assert cards[1] == ("No Fields", "от 2500 лв. бруто", "от 2500 лв. бруто", "Unknown", "от 2500 ", "Unknown")


def test_listing_rows():
    page = """<div class="listItems"><ul class="listItem"><li class="c1"><img title="Premium"></li>
    <li class="c2"><a href="https://l.example/en/it/sofia/77/dev/">Dev</a><br>Salary from: 1 to 2 BGN<br>05 May, Sofia</li>
    <li class="c4"> Acme </li></ul><ul class="listItem"><li class="c1"><img title="Standard"></li></ul></div>"""
    rows = html.listing_rows(html.parse(page))
    assert rows[0] == ("Premium", "https://l.example/en/it/sofia/77/dev/", "Dev", "Acme",
                       ["Dev", "Salary from: 1 to 2 BGN", "05 May, Sofia"])
    assert rows[1] == ("Standard", None, None, None, None)


def test_company_links_and_premium():
    page = ('<a class="mini-company-item premium-company" title="A &amp; B"></a>'
            '<a class="mini-company-item" title=" C "></a>')
    assert html.company_links(html.parse(page)) == [("A & B", True), ("C", False)]


def test_quote_and_coin_blocks():
    page = '<div class="D(ib) Mend(20px)"><span>1,234.56</span><span>+1.25 (+0.69%)</span></div>'
    assert html.quote_spans(html.parse(page)) == ("1,234.56", "+1.25 (+0.69%)")
    assert html.quote_spans(html.parse("<div></div>")) == (None, None)
    coin = '<div class="sc-16r8icm-0 nds9rn-0 dAxhCK"><table><tr><td>$1</td><td>x</td></tr></table><span>s</span></div>'
    assert html.coin_cells(html.parse(coin)) == (["$1", "x"], ["s"])


def test_stray_end_tags_are_ignored():
    doc = html.parse("<div class='x'></span><p>a</div><div class='x'>b</div>")
    assert [d.text() for d in doc.find_all("div", "x")] == ["a", "b"]
