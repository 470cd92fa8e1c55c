"""Web pages of many layouts with known main text, from which the block labeller learns.

Layouts are put together at random: what stands around an article, in which order, in
which elements and under which names.  Their words come from real pages, so that a
word tells main text from the rest only where it does so in general.
"""

from __future__ import annotations

import random

# Class or id names of a page's parts, as they are common on the web.
MAIN = ("content main article post entry story body text page blog news detail prose markdown primary single "
        "post-content entry-content article-body story-body main-content page-content post-body").split()
MENU = "nav menu navbar navigation topnav main-menu links breadcrumb breadcrumbs tabs pagination toc skip".split()
HEADER = "header masthead top site-header banner logo branding topbar hero-header".split()
FOOTER = "footer bottom site-footer copyright colophon foot legal imprint".split()
SIDEBAR = "sidebar side aside widget related recent popular trending tags categories secondary rail recommended more".split()
NOTICE = "notice cookie cookies consent gdpr alert newsletter subscribe popup modal paywall message privacy toast".split()
ADVERT = "ad ads advert advertisement sponsored sponsor promo promotion banner-ad adsense partner commercial".split()
FORM = "form search login signup contact newsletter-form comment-form feedback register".split()
COMMENTS = "comments comment comment-list responses replies reply discussion reader-comments disqus thread feedback".split()
SHARE = "share social sharing buttons follow actions tools meta-links".split()
NEUTRAL = "container wrapper row col inner outer layout grid box section block clearfix page-wrap app root".split()
# Phrases that stand in such parts.
PHRASES = {
    "notice": ["We use cookies to improve your experience.", "Accept all cookies", "Subscribe to our newsletter",
               "This site uses cookies. By continuing you agree.", "Sign up for free updates"],
    "advert": ["Advertisement", "Sponsored", "Buy now", "Limited offer: 50% off", "Shop the sale today"],
    "footer": ["&copy; 2024 All rights reserved.", "Privacy policy &middot; Terms of use", "Contact us", "Imprint"],
    "comments": ["Leave a reply", "3 comments", "Reply", "Report", "Posted by", "Log in to comment"],
    "sidebar": ["Related articles", "Most read", "Popular posts", "You may also like", "Tags", "Archive"],
    "share": ["Share this", "Tweet", "Share on Facebook", "Email", "Print"],
    "form": ["Name", "Email address", "Search", "Send", "Password", "Submit"],
}

CLOSING = ["Released under a free licence.", "First published in 2019.", "Photo by the author.", "Read more next week.",
           "The author works as an editor.", "Translated from the original."]


class Layout:
    """Writes one page; ``kept`` has the parts of it, from start to end, that are main text."""

    def __init__(self, rng: random.Random, words: list[str]):
        self.rng, self.words = rng, words
        self.out: list[str] = []
        self.size = 0
        self.kept: list[tuple[int, int]] = []
        self.plain = rng.random() < 0.15  # elements without class names

    def put(self, text: str) -> None:
        self.out.append(text)
        self.size += len(text)

    def some(self, low: int, high: int) -> str:
        return " ".join(self.rng.choices(self.words, k=self.rng.randint(low, high))) if self.words else ""

    def sentence(self, low: int, high: int) -> str:
        return self.some(low, high).capitalize() + self.rng.choice([".", ".", ".", "?", ""])

    def named(self, names: list[str], tags: str) -> tuple[str, str]:
        """Start and end tag of an element that says what it is, by its kind or by its name."""
        rng = self.rng
        telling, *others = tags.split()  # a div says nothing by itself
        if telling != "div" and (self.plain or rng.random() < 0.5):
            tag, attributes = telling, rng.choice(["", "", f' class="{rng.choice(names)}"'])
        else:
            name = rng.choice(names) + rng.choice(["", "", "", "-" + rng.choice(NEUTRAL), f" {rng.choice(NEUTRAL)}"])
            tag, attributes = rng.choice(others or [telling]), f' {rng.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{attributes}>", f"</{tag}>"

    def links(self, n: int) -> None:
        bare = self.rng.random() < 0.2
        self.put("" if bare else "<ul>")
        for _ in range(n):
            link = f'<a href="/{self.some(1, 1)}">{self.some(1, 4)}</a>'
            self.put(f"{link} " if bare else f"<li>{link}</li>")
        self.put("" if bare else "</ul>")

    def part(self, kind: str, names: list[str], tags: str) -> None:
        """A part of the page that is not main text."""
        rng = self.rng
        start, end = self.named(names, tags)
        self.put(start)
        if kind in PHRASES and rng.random() < 0.5:
            tag = rng.choice(["p", "div", "h3", "span", "strong"])
            self.put(f"<{tag}>{rng.choice(PHRASES[kind])}</{tag}>")
        if kind == "menu":
            self.links(rng.randint(2, 9))
        elif kind == "comments":
            for _ in range(rng.randint(1, 6)):
                tag = rng.choice(["div", "li", "article", "p"])
                self.put(f'<{tag} class="{rng.choice(COMMENTS)}"><b>{self.some(1, 2)}</b><p>{self.sentence(3, 60)}</p></{tag}>')
        elif kind == "form":
            self.put("<form>" if "<form" not in start else "")
            for _ in range(rng.randint(1, 4)):
                self.put(f"<label>{self.some(1, 3)}</label><input name=a><div><button>{self.some(1, 2)}</button></div>")
            self.put(f"<p>{self.sentence(3, 15)}</p>" if rng.random() < 0.3 else "")
            self.put("</form>" if "<form" not in start else "")
        elif kind == "sidebar":
            for _ in range(rng.randint(1, 3)):
                self.put(f"<h3>{self.some(1, 4)}</h3>")
                self.links(rng.randint(2, 6)) if rng.random() < 0.6 else self.put(f"<p>{self.sentence(5, 50)}</p>")
        else:
            if kind == "header" and rng.random() < 0.4:
                self.put(f"<h1>{self.some(1, 4)}</h1>")
            text = self.sentence(1, 30)
            self.put(rng.choice([text, f"<p>{text}</p>", f"{rng.choice(['&copy; ', ''])}{text}"]))
            if rng.random() < 0.3:
                self.links(rng.randint(1, 5))
        self.put(end)

    def article(self) -> None:
        rng = self.rng
        start, end = self.named(MAIN, rng.choice(["article div section", "main div", "article article", "div div"]))
        self.put(start)
        inner = rng.random() < 0.25
        self.put(f'<div class="{rng.choice(MAIN + NEUTRAL)}">' if inner else "")
        began = self.size
        if rng.random() < 0.9:
            self.put(f"<h1>{self.some(2, 14)}</h1>")
        for _ in range(rng.randint(0, 3) if rng.random() < 0.3 else rng.randint(1, 25)):
            kind = rng.random()
            text = self.sentence(1, 12) if rng.random() < 0.3 else " ".join(self.sentence(3, 25) for _ in range(rng.randint(1, 6)))
            if kind < 0.7:
                self.put(f"<p>{text}" + rng.choice(["</p>", "</p>", "</p>", "\n"]))
            elif kind < 0.78:
                self.put(f"<p><b>{text}<br>")
            elif kind < 0.85:
                self.put(f"<h{rng.randint(2, 4)}>{self.some(1, 8)}</h2>")
            elif kind < 0.9:
                self.put("<ul>" + "".join(f"<li>{self.sentence(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.94:
                self.put(f"<{(tag := rng.choice(['blockquote', 'pre', 'div', 'figcaption']))}>{text}</{tag}>")
            elif kind < 0.96:
                self.put("<table>" + f"<tr><td>{self.some(1, 3)}</td><td>{self.some(1, 3)}</td></tr>" * 2 + "</table>")
            else:
                self.kept.append((began, self.size))
                self.part(*rng.choice(INSIDE))
                began = self.size
        if rng.random() < 0.3:  # an article may end in words that are common elsewhere
            self.put(f"<p>{rng.choice(CLOSING + PHRASES['footer'] + [self.sentence(1, 8)])}</p>")
        self.kept.append((began, self.size))
        if rng.random() < 0.15:
            self.part(*rng.choice(INSIDE))
        self.put(("</div>" if inner else "") + end)


PARTS = {
    "menu": ("menu", MENU, "nav div ul"), "header": ("header", HEADER, "header div"), "advert": ("advert", ADVERT, "div div"),
    "notice": ("notice", NOTICE, "div div section"), "sidebar": ("sidebar", SIDEBAR, "aside div section"),
    "form": ("form", FORM, "form div"), "comments": ("comments", COMMENTS, "div section ol"),
    "share": ("share", SHARE, "div ul"), "footer": ("footer", FOOTER, "footer div"),
}
INSIDE = [PARTS[k] for k in ("advert", "share", "sidebar", "notice", "form")]


def made_page(seed: int, words: list[str]) -> tuple[str, list[tuple[int, int]]]:
    """A page and the places of its main text; the same for the same seed and words."""
    rng = random.Random(seed)
    page = Layout(rng, words)
    page.put(f"<!DOCTYPE html><html><head><title>{page.some(1, 9)}</title><style>p{{}}</style></head><body>")
    around = rng.random() < 0.4
    page.put(f'<div class="{rng.choice(NEUTRAL)}">' if around else "")

    def parts(names: str, share: float) -> None:
        chosen = [n for n in names.split() if rng.random() < share]
        if rng.random() < 0.3:
            rng.shuffle(chosen)
        for name in chosen:
            page.part(*PARTS[name])

    parts("notice header menu advert form menu sidebar advert", 0.4)
    page.article()
    parts("share advert comments form sidebar notice menu", 0.3)
    parts("footer", 0.85)
    page.put("</div>" if around else "")
    text = "".join(page.out)
    return (text[:rng.randint(1, len(text))] if rng.random() < 0.1 else text + "</body></html>"), page.kept
