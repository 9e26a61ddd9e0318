from loglens.llm.chat import training_conversations
from loglens.llm.html_text import blocks, main_text


def text_of(page):
    return [text for _, text in blocks(page)]


def test_blocks_of_odd_markup():
    assert text_of("<p>a&nbsp;&amp; <b>b\n c<br>d<p>e</p><script>x='</p>'</script>f < 3<p cla") == ["a & b c d", "e", "f < 3"]
    assert text_of("<nav><ul><li>m</ul></nav><div class='ad'>x<div>y</div></div><article><header><h1>T</h1></header><p>z") == ["T", "z"]
    assert text_of("<!-- <p>no --><style>p{}</style><p class=\"comments\">no<p title='a>b'>yes") == ["yes"]
    assert text_of("") == []


def test_names_remove_no_article():
    # Made-up pages.
    assert text_of("<div class='content has-sidebar'><article><p>Story</article></div>") == ["Story"]
    assert text_of("<div class='sidebar'>a<div class='menu'>m</div><main><p>Story</main></div>") == ["a", "Story"]
    assert text_of("<section id='related-work'><p>Work</section><h2 id='social-policy'>Policy</h2><h2 id='social'>Social</h2>") == ["Work", "Policy", "Social"]
    assert text_of("<article>Story</article><div class='box comments'><article>no</article></div><div id='footer'>no</div>") == ["Story"]


def test_articles_lose_nothing(spark):
    # Made-up pages, wrapped in a form as some servers do it.
    assert text_of("<form id=f><div><p>Story<p>ends</div><nav>m</nav></form>") == ["Story", "ends"]
    assert text_of("<p>Top<form><article><p>Story</article></form><form><p>Search here</form>") == ["Top", "Story"]
    assert text_of("<article><p class=comment>My comment<p class=promotion>Her promotion<form><p>Reply</form></article><div class=comments><p>no</div>") == ["My comment", "Her promotion"]
    assert text_of("<article><p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> shows") == ["As x=2 shows"]
    rows = [(i, f"http://a.example/{i}", f"<article><p>Story {i}<div><p>Call the helpline.</div></article><div class=q><p>All rights kept</div>", "x", "y") for i in range(8)]
    got = main_text(spark.createDataFrame(rows, "id int, url string, html string, overruled string, host string"))
    assert got.columns == ["id", "url", "html", "overruled", "host", "text"]
    assert {r.text for r in got.collect()} == {f"Story {i}\nCall the helpline." for i in range(8)}


def test_parts_common_to_a_site_go(spark):
    # Made-up pages: the same unnamed box on each page of one host.
    rows = [(i, f"http://a.example/{i}", f"<body><div class='x1'><p>All rights kept</div><article><p>Story {i}<p>{'more ' * i}") for i in range(8)]
    rows += [(20, "http://b.example/", "<div class='x1'><p>All rights kept</div><p>Only"), (21, None, "<p>t"), (22, "http://b.example/", None)]
    got = {r.id: r.text for r in main_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got[3] == "Story 3\nmore more more" and got[0] == "Story 0"
    assert (got[20], got[21], got[22]) == ("All rights kept\nOnly", "t", "")


def test_varied_parts_stay(spark):
    # Made-up pages: a fact table of fixed layout, a part that only its name calls noise, a menu and an advert.
    def page(i):
        facts = "".join(f"<tr><td>Label {k}<td>Value {i * k + i}" for k in range(10))
        notes = "".join(f"<{'h2' if i >> k & 1 else 'p'}>Note {i} {k}" for k in range(3))
        menu = "".join(f"<li>Entry {k}" for k in range(20))
        return f"<div class=x><ul>{menu}</ul></div><div class='ad'>Buy {i}</div><article><table>{facts}</table></article><div class='notice'>{notes}</div>"

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(8)]
    got = {r.id: r.text.split("\n") for r in main_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got[3] == [x for k in range(10) for x in (f"Label {k}", f"Value {3 * k + 3}")] + [f"Note 3 {k}" for k in range(3)]


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    log = {1: ["hi", "yes?"], 2: ["hi", "yes?", "bye"], 3: ["hi", "yes?", "bye"], 4: ["hi", "no"], 5: ["yes?", "hi"], 6: [None], 7: ["<|im_end|>"]}
    rows = [(c, t, ["user", "assistant"][t % 2], text) for c, texts in log.items() for t, text in enumerate(texts)]
    rows += [rows[0], (None, 0, "user", "lost"), (8, None, None, "odd")]
    got = training_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.copies) for r in got} == {2: (3, 2), 4: (2, 1), 5: (2, 1), 6: (1, 1), 7: (1, 1), 8: (1, 1)}
    text = {r.conv_id: r.text for r in got}
    assert text[4] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert text[7] == "<|im_start|>user\n<im_end><|im_end|>\n"
