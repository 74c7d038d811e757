"""Labelled pages for training the page extractor.

All pages and texts are made up. Elements marked ``data-main`` hold article text. Some pages follow a
layout written by hand; others are put together from a site style: an article, and furniture of several
kinds whose elements carry typical names, or none. In layouts, {p} stands for a paragraph, {s} and {l} for a short and a
longer sentence, {w} for a few words and {n} for a list of links.
"""

from __future__ import annotations

import random
import re

SENTENCES = [
    "The river rose again overnight, and the lower meadows were under water by noon.",
    "Farmers moved their animals to the hills; most of them had done so twice before this spring.",
    "Nobody expects the level to fall before the end of the week.",
    "The bridge stays closed until Monday.",
    "Rain is expected in the north tomorrow, with strong winds along the coast until late evening.",
    "“We had an hour to pack,” said a baker whose shop stands by the old mill.",
    "In 1987 the same street was flooded for eleven days.",
    "Mix the flour with two eggs and a pinch of salt, then let the dough rest.",
    "Bake it for forty minutes.",
    "The second movement is slower than most recordings take it, which suits the cellos.",
    "Her new novel follows three sisters who inherit a lighthouse and cannot agree on what to do with it.",
    "Why do bees dance?",
    "Researchers tagged four hundred of them and watched the hive through glass for a whole summer.",
    "The function returns an empty list if nothing was found, so callers need no special case.",
    "Prices had doubled within a year, but wages hardly moved.",
    "He scored twice in the first half and left the pitch with a sore knee.",
    "It was free of charge for children under six, and everybody else could buy a ticket at the gate.",
    "The council will vote on the plan in March, after a hearing that is open to the public.",
]
WORDS = ["Latest news", "World", "A long way home", "Water", "The week in pictures", "Method", "After the flood", "Results", "Sport", "What to do now"]
LINKS = ["Home", "World news", "Sport", "About us", "Contact", "Culture", "Weather", "Older posts", "Archive", "Jobs"]

#: Kind of furniture: tags, names of its elements, and texts besides sentences and links.
FURNITURE = {
    "menu": ("nav div ul", "nav menu navbar navigation topbar breadcrumb toolbar links tabs", []),
    "header": ("header div", "header masthead top branding site logo", ["The Daily Example", "Independent since 1902", "Search"]),
    "footer": ("footer div", "footer bottom copyright legal colophon", ["© 2021 Example Press", "All rights reserved.", "Terms of use and privacy policy", "Follow us for more stories."]),
    "sidebar": ("aside div section", "sidebar side aside widget related recommended popular trending", ["Related stories", "Most read", "Read more"]),
    "notice": ("div section dialog aside", "notice cookie cookies consent gdpr privacy banner popup modal alert overlay", ["We use cookies to make this site work.", "By going on you accept our privacy policy.", "Accept all cookies", "Your consent matters to us and our partners."]),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo promotion", ["Advertisement", "Buy two and get one free, this week only!", "This offer ends on Sunday.", "Sponsored by Example Shoes"]),
    "form": ("form div", "newsletter subscribe signup login search form", ["Subscribe to our newsletter", "Sign in to go on reading.", "Your address", "Register for free"]),
    "comments": ("section div ol", "comments comment respond reply discussion disqus responses commentlist feedback thread", ["3 comments", "Reply", "I could not agree more with this comment.", "Leave a reply"]),
}
#: Ways to hold an article: its start tag and end tag. Without them, it stands in the page's body.
ARTICLES = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<div class='{}'>", "</div>"), ("<section id={}>", "</section>"),
    ("<div>", "</div>"), ("<div><div>", "</div></div>"), ("", ""),
]
ARTICLE_NAMES = "content article post entry story text main page body"

LAYOUTS = [
    "<header><a href='/'>{w}</a><nav>{n}</nav></header><article data-main><h1>{s}</h1><p>{p}</p><p>{s}</p><p>{p}</p></article><footer>&copy; {w}</footer>",
    "<nav>{n}</nav><div class='ad'>{s}</div><article data-main><h1>{w}</h1><p>{p}</p><p>{w}</p><h2>{w}</h2><p>{s}</p></article><footer>{s}</footer>",
    "<nav>{n}</nav><main><h1 data-main>{s}</h1><div class='cookie-notice'>{s} {s}</div><p data-main>{p}</p><aside>{p}</aside><p data-main>{s}</p></main><section id='comments'><h3>{w}</h3><div class='comment'><p>{p}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div id='header'><h1>{w}</h1></div><div id='menu'>{n}</div><div id='content'><div class='post' data-main><h2>{s}</h2><p>{p}</p><p>{p}</p></div></div><div id='sidebar'><h3>{w}</h3>{n}<p>{s}</p></div><div id='footer'><p>{s}</p></div>",
    "<div class='site-header'>{w}</div><div class='entry-content' data-main><p>{p}</p><ul><li>{s}</li><li>{w}</li></ul><blockquote>{p}</blockquote></div><div class='comments-area'><p>{p}</p><form><p>{w}</p><button>{w}</button></form></div><div class='site-footer'>{n}</div>",
    "<div class='banner advert'>{s}</div><div role='navigation'>{n}</div><div class='story-body' data-main><p>{s}</p><p>{p}</p></div><div class='related'><h3>{w}</h3>{n}</div><div class='newsletter'><p>{s}</p><form>{w}<input></form></div>",
    "<article><header><h1 data-main>{s}</h1><span class='meta'>{w}</span></header><div class='body' data-main><p>{p}</p><p>{s}</p></div><div class='share social'>{n}</div><div class='ad'>{p}</div><div data-main><p>{p}</p></div><footer>{w}</footer></article><aside class='sidebar'>{p}</aside>",
    "<div class='top'>{n}</div><div><h1 data-main>{s}</h1><p data-main>{p}</p><p data-main>{p}</p><p data-main>{s}</p></div><div class='bottom'>{n}<p>&copy; {s}</p></div>",
    "<div class='notice'><p>{p}</p></div><header><p>{s}</p></header><main><article data-main><p>{p}</p><table><tr><td>{w}</td><td>{w}</td></tr></table><pre>{s}</pre></article><section class='comments'><article class='comment'><p>{p}</p></article><article class='comment'><p>{s}</p></article></section></main><footer><p>{p}</p></footer>",
    "<div class='breadcrumb'>{n}</div><article data-main><h1>{w}</h1><p>{s}</p><p>{w}</p><p>{w}</p></article><aside><div class='widget promo'>{p}</div></aside><form class='login'><p>{s}</p></form><div class='cookie banner'><p>{p}</p></div>",
    "<header class='masthead'><p>{w}</p><p>{s}</p></header><section class='article-text' data-main><h2>{w}</h2><p>{p}</p></section><section class='responses'><h3>{w}</h3><ol class='commentlist'><li><p>{p}</p></li><li><p>{p}</p></li></ol></section><div class='sponsored'>{s}</div>",
    "<nav>{n}</nav><article data-main><p>{p}</p><div>{s}</div><p>{p}</p></article><div class='popup modal'><p>{p}</p></div><div class='disqus reply'><p>{s}</p><p>{p}</p></div><div class='legal copyright'>{s}</div>",
    "<aside><p>{p}</p></aside><article data-main><h1>{w}</h1><p>{w}</p><figure><figcaption>{s}</figcaption></figure><p>{p}</p></article><aside><p>{s}</p>{n}</aside><dialog><p>{s}</p></dialog><footer><p>{s}</p>{n}</footer>",
    "<nav>{n}</nav><div class='ad'>{l}</div><article data-main><h1>{l}</h1><p>{l}</p><p>{p}</p><p>{w}.</p><p>{l}</p><p>{s}</p></article><footer>&copy; {w}. {l}</footer>",
    "<header>{l}</header><article data-main><h1>{w}</h1><p>{s}</p><p>{l}</p><p>{l}</p></article><aside><p>{l}</p></aside><footer><p>{l} {s}</p></footer>",
    "<div class='cookies'>{l}</div><main data-main><h1>{s}</h1><p>{l}</p><p>{w}</p><p>{l}</p></main><div class='footer'><p>{l}</p></div>",
    "<div class='header'>{l}</div><div class='content main text' data-main><h1>{w}</h1><p>{l}</p><p>{p}</p><p>{l}</p></div><div class='comments'><p>{l}</p><p>{p}</p></div><div class='footer'>{l}</div>",
    "<article data-main><h1>{s}</h1><p>{p}</p><p>{l}</p></article><section class='comments'><h2>{w}</h2><article class='comment'><p>{l}</p></article></section><aside class='ads'>{l}</aside><footer>{l}</footer>",
]



def _filler(rng: random.Random, kind: str) -> str:
    if kind == "p":
        return " ".join(rng.sample(SENTENCES, rng.randint(2, 6)))
    if kind == "n":
        return "<ul>" + "".join(f"<li><a href='/{i}'>{w}</a></li>" for i, w in enumerate(rng.sample(LINKS, rng.randint(2, 6)))) + "</ul>"
    if kind == "w":
        return rng.choice(WORDS)
    return rng.choice([s for s in SENTENCES if (len(s) < 60) == (kind == "s")])


def _furniture(rng: random.Random, kind: str, bare: bool) -> str:
    """One piece of furniture; a ``bare`` one is known by its tag or texts alone."""
    tags, names, texts = FURNITURE[kind]
    if kind == "menu" or (kind in ("header", "footer", "sidebar") and rng.random() < 0.4):
        body = _filler(rng, "n")
    elif kind == "comments":
        one = "<div>" if bare else f"<div class='{rng.choice(names.split())}'>"
        body = f"<h3>{texts[0]}</h3>" + "".join(f"{one}<p>{_filler(rng, rng.choice('psl'))}</p></div>" for _ in range(rng.randint(1, 3)))
    else:
        body = "".join(f"<p>{t}</p>" for t in rng.sample(texts, rng.randint(1, 2)))
        if kind in ("advert", "sidebar", "footer", "notice") and not bare and rng.random() < 0.5:
            body += f"<p>{_filler(rng, rng.choice('slp'))}</p>"
    tag = rng.choice(tags.split()) if not bare else tags.split()[0]
    name = "" if bare else f" {rng.choice(['class', 'id'])}='{rng.choice(['', 'site-', 'x-'])}{rng.choice(names.split())}'"
    return f"<{tag}{name}>{body}</{tag}>"


def _styled_page(rng: random.Random) -> str:
    bare = rng.random() < 0.25
    start, end = rng.choice(ARTICLES)
    start = start.format(rng.choice(ARTICLE_NAMES.split()))
    parts = [f"<h1 data-main>{_filler(rng, rng.choice('wsl'))}</h1>"] if rng.random() < 0.8 else []
    tag = rng.choice(["p"] * 4 + ["div"])
    for _ in range(rng.randint(1, 6)):
        parts.append(f"<{tag} data-main>{_filler(rng, rng.choice('ppls'))}</{tag}>")
        if start in ("<article>", "<main>") and rng.random() < 0.3:
            # Articles, too, hold such phrases.
            parts.append(f"<p data-main>{rng.choice(rng.choice([f[2] for f in FURNITURE.values() if f[2]]))}</p>")
        if rng.random() < 0.15:
            parts.append(f"<h2 data-main>{_filler(rng, 'w')}</h2><ul data-main><li>{_filler(rng, 's')}</li><li>{_filler(rng, 'l')}</li></ul>")
        if rng.random() < 0.15:
            parts.append(_furniture(rng, rng.choice(["notice", "advert", "form"]), False))
    before = [_furniture(rng, k, bare) for k in ("notice", "header", "menu", "advert") if rng.random() < 0.5]
    after = [_furniture(rng, k, bare) for k in ("comments", "form", "sidebar", "advert", "footer") if rng.random() < 0.5]
    return "".join([*before, start, *parts, end, *after])


def labelled_pages(styles: int = 300, seed: int = 1) -> list[str]:
    """Every layout once, pages that are one text without markup, and ``styles`` pages in styles of their own."""
    rng = random.Random(seed)
    written = [re.sub(r"\{(\w)\}", lambda m: _filler(rng, m[1]), layout) for layout in LAYOUTS]
    plain = [f"<body data-main>{_filler(rng, kind)}" for kind in "ppplls" * 4]
    return [f"<html><body>{page}</body></html>" for page in [*written, *plain, *(_styled_page(rng) for _ in range(styles))]]
