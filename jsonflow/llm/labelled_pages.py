"""A small labelled table of web-page blocks, written for this purpose.

Each page is invented. Blocks inside an element with the attribute ``keep`` are main text; all others
are not. The pages show the usual parts of a site with and without telling tags and class names.
"""

WORDS = "a short made up run of plain words that reads like one more line of the story being told here today and goes on for a while"
LONG, MEDIUM, SHORT = f"{WORDS}. {WORDS}.", WORDS, "Plain words here."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
RELATED = '<h3>More stories</h3><p><a href="/1">Another story with a rather long headline that links away</a></p><p><a href="/2">One more</a></p>'



def line(n: int) -> str:
    """A text of ``n`` words."""
    return " ".join((WORDS.split() * (n // 20 + 1))[:n])


def story(n: int) -> str:
    """Paragraphs of a text, long ones and runs of short ones."""
    return "".join(f"<p>{line(k)}</p>" for k in (2 * n + 20, n, n // 2 + 2, n + 1, 3 * n + 15, n // 2 + 3, n + 25, 40))


def teasers(n: int) -> str:
    """Texts of ``n`` words and more, each followed by its link."""
    return "".join(f"<p>{line(k)}</p><p><a href='/t'>{line(3 + k)}</a></p>" for k in (n, n + 3, 2 * n + 10))


def plain_page(n: int) -> str:
    """A page of nothing but ``div`` and ``p``, where only words and links tell the story from teasers and
    from the short lines at the end."""
    return f"<div>{MENU}</div><div>{teasers(n)}</div><div keep>{story(n)}</div><div>{teasers(n)}</div><div><p><a href='/p'>Privacy</a></p><p>{line(3)}</p><p>{line(2 + n % 4)}</p><p>{line(4)}</p></div>"


def bare_page(n: int) -> str:
    """A page that starts and ends with its story."""
    return f"<div keep>{story(n)}</div>"


def marked_page(n: int) -> str:
    """A page where sidebar and reader comments read just like the story, which also lists its sources, and only
    elements tell them apart."""
    return f"<aside>{story(n)}</aside><article keep>{story(n)}{teasers(n)}</article><div class='comments'>{story(n)}</div>"


PAGES = (
    f"<header><h1>Site name</h1><p>{SHORT}</p></header><nav>{MENU}</nav><article keep><h1>Title of it</h1><p>{LONG}</p><p>{SHORT}</p><p>{MEDIUM}</p><p>Yes.</p></article><footer><p>&copy; Site</p><p>{MEDIUM}</p></footer>",
    f'<nav>{MENU}</nav><div class="ad">{SHORT}</div><article keep><h1>Title</h1><p>{SHORT}</p><p>No.</p></article><footer>{MEDIUM}</footer>',
    f'<div class="ad">{MEDIUM}</div><article keep><header><h1>Title with a few words</h1></header><p>{MEDIUM}</p><ul><li>First</li><li>Second point</li></ul><p><a href="/s">Source</a></p></article><aside>{MEDIUM}</aside>',
    f'<main><div keep><h2>Title</h2><p>{LONG}</p><p>{MEDIUM}</p><p>Short.</p></div><section class="comments"><p>{MEDIUM}</p><p>{LONG}</p></section><form><p>{SHORT}</p><label>Your name</label></form></main>',
    f'<article><div keep><p>{LONG}</p><blockquote>{SHORT}</blockquote></div><div class="share">Share this</div><div class="ad"><p>{LONG}</p></div><div keep><p>{MEDIUM}</p></div></article><aside class="sidebar">{RELATED}<p>{LONG}</p></aside>',
    f'<div class="cookie-notice"><p>{MEDIUM}</p><p>{SHORT}</p></div><div class="menu">{MENU}</div><div class="content" keep><h1>Title</h1><p>{MEDIUM}</p><p>{SHORT}</p></div><div id="footer"><p>{MEDIUM}</p></div>',
    f"<div>{MENU}</div><div keep><p>{LONG}</p><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p></div><div>{RELATED}</div><div><a href='/t'>Terms</a> <a href='/p'>Privacy</a></div>",
    f"<div><p><a href='/'>Home</a></p><p>{SHORT}</p></div><div keep><p>{LONG}</p><p>{MEDIUM}</p><p>{LONG}</p></div><div><p>{SHORT}</p><p><a href='/x'>Next page</a></p></div>",
    f"<article keep><p><a href='/long'>{MEDIUM}</a></p><p>{LONG}</p><table><tr><td>One</td><td>2</td></tr></table></article><div class='related'>{RELATED}</div>",
    f'<body class="has-sidebar"><div class="site-header">{MENU}</div><article class="post tag-cookies" keep><div class="article-header"><h1>Title</h1></div><p>{MEDIUM}</p><p><a href="/s">Source</a></p><p>{SHORT}</p><p>{LONG}</p><p><a href="/m">More on this</a></p></article><div class="widget-area">{RELATED}</div></body>',
    f'<body class="sidebar"><div class="main-nav">{MENU}</div><div class="post category-social" keep><div class="post-header"><h1>Title of it</h1></div><p>{LONG}</p><p>{MEDIUM}</p></div><div class="related-posts">{RELATED}</div></body>',
    f'<body class="page has-sidebar"><div class="content" keep><p>{LONG}</p><p>{MEDIUM}</p></div><div class="sidebar-right">{RELATED}</div></body>',
    f'<body class="no-comments"><div class="entry" keep><p>{MEDIUM}</p><p>{LONG}</p><p>{MEDIUM}</p></div><div class="site-footer">{MENU}</div></body>',
    f'<nav><a href="/">Home</a></nav><article class="post category-news" keep><h1>Title</h1><p><a href="/a">Source</a></p><p>Yes.</p><p><a href="/b">{SHORT}</a></p><p>{SHORT}</p><p><a href="/c">More</a></p><p>{MEDIUM}</p><ul><li><a href="/d">One</a></li><li><a href="/e">Two</a></li><li>Three</li></ul></article>',
    *[page(n) for n in (5, 8, 11, 14, 18, 23) for page in (plain_page, bare_page, marked_page)],
)
