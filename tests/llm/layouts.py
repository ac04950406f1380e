"""Synthetic HTML pages with held-out layouts that appear in neither the sample nor training data."""

ARTICLE_BLOCKS = [
    "A headline",
    *(f"Paragraph {n} tells of the matter at some length. " * 6 for n in "123"),
]
ARTICLE_TEXT = "\n".join(text.strip() for text in ARTICLE_BLOCKS)
HEADLINE = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{text}" for text in ARTICLE_BLOCKS[1:])
BODY = HEADLINE + PARAGRAPHS
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/about>About us</a><li><a href=/x>Shop</a></ul>"
PAGE_HEADER = f"<header><p>The daily paper</p><nav>{NAV_LINKS}</nav></header>"
PAGE_FOOTER = f"<aside><h3>More stories</h3>{NAV_LINKS}</aside><footer><p>All rights reserved</p></footer>"
READER_COMMENT = f"<p>{'I disagree with all of it. ' * 20}</p>"

SIMPLE_LAYOUTS = [
    f"""<body class="has-sidebar"><header><h1>Site</h1>{NAV_LINKS}</header>
    <div id="cookieBanner">We use cookies.</div><main><article>{BODY}
    <div class="ad-slot">Buy this now</div><form><label>Your mail</label></form></article>
    <section id="comments"><article><p>{"I disagree with all of it. " * 20}</article></section>
    </main><aside><p>More stories</p></aside><footer>Imprint</footer>""",
    f'<div class="menu">{NAV_LINKS}</div><div class="post">{BODY}</div>'
    '<div class="footer">Imprint</div>',
    f"<div>{NAV_LINKS}</div><div>{BODY}</div><div><p>All rights reserved</p>{NAV_LINKS}</div>",
]

# The article is wrapped in an element whose tag or class suggests boilerplate.
MISLEADING_LAYOUTS = [
    f'<body><div class="page sticky-header">{PAGE_HEADER}<article>{BODY}</article>{PAGE_FOOTER}</div>',
    f'<body>{PAGE_HEADER}<article class="post comments-open">{BODY}</article>{PAGE_FOOTER}',
    f'<body>{PAGE_HEADER}<div class="content-sidebar-wrap"><article>{BODY}</article>{PAGE_FOOTER}</div>',
    f'<body>{PAGE_HEADER}<div class="overflow-hidden"><article>{BODY}</article></div>{PAGE_FOOTER}',
    f'<body><form id="aspnetForm">{PAGE_HEADER}<div id="content">{BODY}</div>{PAGE_FOOTER}</form>',
    f"<body><form>{PAGE_HEADER}<div>{BODY}</div>{PAGE_FOOTER}</form>",
]

# Additional layouts used to measure precision and recall.
VARIED_LAYOUTS = [
    f"""{PAGE_HEADER}<main><article><header class="entry-header">{HEADLINE}</header>
    <div class="entry-content">{PARAGRAPHS}</div><div class="entry-footer">Filed under news</div>
    </article><div class="post-comments"><div class="comment-content">{READER_COMMENT}</div>
    <div class="comment-content">{READER_COMMENT}</div></div></main>{PAGE_FOOTER}""",
    f"""<div class="layout nav-open"><div class="layout-sidebar-left">{PAGE_HEADER}<main>{BODY}</main>
    <div class="sidebar-content">{READER_COMMENT}</div></div></div>""",
    f"""<table><tr><td class="menu">{NAV_LINKS}</td><td>{BODY}</td></tr>
    <tr><td class="footer">Printed in small type</td></tr></table>""",
    f"""{PAGE_HEADER}<div role="main"><div class="story share-enabled">{BODY}
    <div class="share-tools">{NAV_LINKS}</div></div></div>
    <div class="related-stories"><article><h2>Another story</h2><p>Its first line</article>
    </div>""",
    f"""<div id="app" class="modal-closed"><div role="dialog"><p>Sign up today</p></div>{PAGE_HEADER}
    <div><div><section>{BODY}</section></div></div>{PAGE_FOOTER}</div>""",
    f"""{PAGE_HEADER}<article>{BODY}<section class="comments"><h2>Three replies</h2>{READER_COMMENT * 3}</section>
    </article>{PAGE_FOOTER}""",
    f"""<div class="topbar">Free delivery this week</div>{PAGE_HEADER}<div class="container ads-enabled">
    <div class="row"><div class="col-8" itemprop="articleBody">{BODY}</div>
    <div class="col-4 widget-area">{READER_COMMENT}</div></div></div>""",
    f"""{PAGE_HEADER}<div hidden>{READER_COMMENT}</div><main class="search-result-page">{BODY}</main>
    <form class="newsletter"><p>Get our letter every week</p><button>Send</button></form>""",
]
