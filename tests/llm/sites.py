"""Hand-written templates for fictional sites, held out from extractor training.

Placeholders: ``{article}`` is the article paragraphs, ``{start}`` and ``{end}`` are their first and
second halves, ``{title}`` is the headline, and ``{a}`` to ``{f}`` are boilerplate sentences.
"""

_LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
_LIST = '<ul><li><a href="/1">First story</a></li><li><a href="/2">Second story</a></li></ul>'

SITE_TEMPLATES = {
    "semantic": f"""
        <header><h1>The Daily</h1><p>{{a}}</p><nav>{_LIST}</nav></header>
        <div class="cookie-notice"><p>{{b}}</p><button>Accept</button></div>
        <main><article><header><h1>{{title}}</h1></header>{{article}}</article>
        <section id="comments"><h2>Comments</h2>
        <article class="comment"><p>{{c}}</p></article><article><p>{{d}}</p></article></section>
        </main><aside><h3>About</h3><p>{{e}}</p></aside><footer><p>{{f}}</p></footer>""",
    "clutter_inside_the_article": f"""
        <nav>{_LINKS}</nav><article><h1>{{title}}</h1><div class="share">{_LINKS}</div>
        <div class="ad">{{a}}</div>{{article}}<aside>{{b}}</aside>
        <form><label>{{c}}</label><input></form><div class="comments"><p>{{d}}</p><p>{{e}}</p></div>
        <footer>{{f}}</footer></article>""",
    "named_boxes": f"""
        <div id="wrap"><div id="header">{{a}}</div><div id="mainMenu">{_LIST}</div>
        <div id="content"><div class="post"><h2 class="post-title">{{title}}</h2>
        <div class="post-body">{{article}}</div></div>
        <div class="comment-list"><div class="c"><div class="content"><p>{{b}}</p></div></div>
        <div class="c"><div class="content"><p>{{c}}</p></div></div></div></div>
        <div id="sidebar"><p>{{d}}</p>{_LIST}</div><div id="footer">{{e}}</div></div>""",
    "anonymous_boxes": f"""
        <div class="x1">{_LINKS}</div><div class="x2">{{a}}</div>
        <div class="x3"><div class="x4"><h1>{{title}}</h1>{{article}}</div>
        <div class="x5"><div>{{b}}</div>{_LIST}</div></div><div class="x6">&copy; {{c}}</div>""",
    "table": f"""
        <table><tr><td colspan=2>{_LINKS}<tr><td>{_LIST}<td><h1>{{title}}</h1>{{article}}
        <tr><td colspan=2>&copy; {{a}}</table>""",
    "page_wide_form": f"""
        <form id="aspnetForm"><div role="navigation">{_LINKS}</div>
        <div role="main"><h1>{{title}}</h1>{{article}}</div>
        <div role="complementary">{{a}}</div><div role="contentinfo">{{b}}</div></form>""",
    "main_only": f"""
        <div class="top">{_LINKS}</div><div class="box">{{a}}</div>
        <main><h1>{{title}}</h1>{{article}}</main>
        <div class="box"><p>{{b}}</p><p>{{c}}</p></div><div class="end">{{d}}</div>""",
    "hidden_parts": """
        <div style="display: none">{a}</div><div id="content"><h1>{title}</h1>{start}
        <p hidden>{b}</p>{end}<div aria-hidden="true">{c}</div></div>""",
    "teasers_marked_as_articles": f"""
        <nav>{_LINKS}</nav><article class="post tag-social"><h1>{{title}}</h1>{{article}}</article>
        <div><article><h3><a href="/1">Next story</a></h3><p>{{a}}</p></article>
        <article><h3><a href="/2">Earlier story</a></h3><p>{{b}}</p></article></div>
        <aside><article><p>{{c}}</p></article></aside><footer>{{d}}</footer>""",
    "split_by_links": f"""
        <div class="k1">{_LIST}</div><div class="k2"><h1>{{title}}</h1>
        <div class="k3">{{start}}</div><div class="k4"><a href="/buy">{{a}}</a></div>
        <div class="k3">{{end}}</div></div><div class="k5">{{b}} {_LINKS}</div>""",
    "anonymous_comments": f"""
        <div>{_LINKS}</div><div><div><h1>{{title}}</h1>{{article}}</div><div><h3>3 replies</h3>
        <div><a href="/u/1">Kim</a><p>{{a}}</p></div><div><a href="/u/2">Sam</a><p>{{b}}</p></div>
        <div><a href="/u/3">Ali</a><p>{{c}}</p></div></div></div><div><p>{{d}}</p>{_LINKS}</div>""",
    "bare": "<h1>{title}</h1>{article}",
}
