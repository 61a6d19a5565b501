"""Random page layouts whose main text is marked, to train the extraction model."""

from __future__ import annotations

import random


def sample_page(rng: random.Random) -> str:
    """One page. Elements of the main text carry the attribute ``data-main``."""

    def words(lo: int, hi: int) -> str:
        made = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 10))) for _ in range(rng.randint(lo, hi))]
        return (" ".join(made).capitalize() + rng.choice([".", ".", ".", "!", "?", ""])).replace(" ", rng.choice([" ", ", "]), 1)

    def links(n: int) -> str:
        return "".join(f"<li><a href='#'>{words(1, 2)}</a></li>" for _ in range(n))

    def named(tag: str, *names: str) -> str:
        """An opening of the semantic tag or of a div or section with a telling name."""
        if tag and rng.random() < 0.5:
            return tag
        name = rng.choice(names)
        return f"{rng.choice(['div', 'div', 'section'])} {rng.choice(['class', 'id', 'class'])}='{name}'"

    def element(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def some(share: float, make) -> str:
        return make() if rng.random() < share else ""

    def boilerplate() -> dict:
        return {
            "menu": lambda: element(named("nav", "menu", "main-nav", "navbar", "breadcrumbs"), f"<ul>{links(rng.randint(2, 9))}</ul>"),
            "head": lambda: element(named("header", "site-header", "masthead", "topbar"), f"<a href='/'>{words(1, 3)}</a>" + some(0.5, lambda: f"<p>{words(2, 9)}</p>")),
            "foot": lambda: element(named("footer", "footer", "site-footer", "copyright", "legal"), f"&copy; {words(1, 25)}" + some(0.4, lambda: f"<p>{words(3, 30)}</p>")),
            "side": lambda: element(named("aside", "sidebar", "related", "widget", "right-rail"), some(0.6, lambda: f"<h3>{words(1, 4)}</h3>") + rng.choice([f"<ul>{links(rng.randint(2, 6))}</ul>", f"<p>{words(5, 60)}</p>"])),
            "notice": lambda: element(named("dialog", "cookie-notice", "consent", "alert", "notice", "banner"), f"<p>{words(4, 40)}</p>" + some(0.5, lambda: "<button>OK</button>")),
            "advert": lambda: element(named("", "ad", "ads", "advert", "promo", "sponsored", "ad-slot"), rng.choice([words(2, 50), f"<p>{words(2, 40)}</p>"])),
            "form": lambda: element(named("form", "newsletter", "search", "login-form", "subscribe"), f"<label>{words(1, 6)}</label><input>" + some(0.5, lambda: f"<p>{words(2, 15)}</p>")),
            "comments": lambda: element(named("", "comments", "comment-list", "discussion", "replies"), "".join(
                element(rng.choice(["div class='comment'", "article class='comment'", "li", "p"]), rng.choice([words(2, 60), f"<p>{words(2, 60)}</p>"])) for _ in range(rng.randint(1, 5)))),
            "share": lambda: element(named("", "share", "social", "tags"), f"<ul>{links(rng.randint(1, 4))}</ul>"),
        }

    def beside() -> str:
        """Text outside the article that has no element of its own: labels, skip links, credits."""
        return some(0.15, lambda: rng.choice([words(1, 3), words(1, 20), f"<a href='#'>{words(1, 4)}</a>", f"&copy; {words(1, 9)}"]))

    other = boilerplate()
    blocks = [f"<h1 data-main>{words(1, 12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 15])):
        tag = rng.choices(["p", "h2", "blockquote", "ul", "table"], [20, 2, 1, 1, 1])[0]
        inner = words(1, rng.choice([2, 10, 60, 150]))
        if tag == "ul":
            inner = "".join(f"<li data-main>{words(1, 12)}</li>" for _ in range(rng.randint(1, 6)))
        elif tag == "table":
            inner = "".join(f"<tr data-main><td data-main>{words(1, 3)}</td><td data-main>{words(1, 3)}</td></tr>" for _ in range(3))
        elif rng.random() < 0.15:
            inner += f" <a href='#' data-main>{words(1, 4)}</a> {words(1, 9)}"
        bare = tag == "p" and rng.random() < 0.06  # text of the article without an element of its own
        blocks.append(f"{inner}<br><br>" if bare else f"<{tag} data-main>{inner}</{tag}>")
        if rng.random() < 0.12:
            blocks.append(other[rng.choice(["advert", "form", "side", "share", "notice"])]())
    if rng.random() < 0.25:
        blocks.append(other["comments"]())
    container = rng.choice(["article", "article", "article", "main", "div class='content'", "div class='post-body'", "div id='article'", "div", "section"])
    parts = ["".join(blocks)]
    parts[0] = f"<{container} data-main>{parts[0]}</{container.split()[0]}>"
    after = [other["comments"]()] * (rng.random() < 0.35) + [other["side"]()] * (rng.random() < 0.4)
    inner = some(0.2, other["side"]) + parts[0] + "".join(after)
    inner = beside() + inner + beside()
    if rng.random() < 0.5:
        wrapper = rng.choice(["main", "div", "div id='page'", "div class='wrapper'", "div class='container'"])
        inner = f"<{wrapper}>{inner}</{wrapper.split()[0]}>"
    top = [some(0.6, other["head"]), some(0.7, other["menu"]), some(0.3, other["notice"]), some(0.4, other["advert"]), some(0.2, other["form"])]
    rng.shuffle(top)
    end = [some(0.2, other["form"]), some(0.2, other["advert"]), some(0.8, other["foot"]), some(0.15, other["notice"])]
    return f"<html><head><title>{words(1, 9)}</title></head><body>{beside()}{''.join(top)}{beside()}{inner}{''.join(end)}{beside()}</body></html>"
