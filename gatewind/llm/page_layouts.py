"""Labelled pages in common web layouts, for training a content model when no labelled crawl is available.

The pages are synthetic and use filler text. The model sees only markup and text lengths, so the generator varies
those: semantic tags, `div`s with or without attributes, layout tables, and articles from one word to many sections.
"""

import random
import string
from collections.abc import Iterator

_BLOCK_KINDS = ("p",) * 14 + (
    "h2",
    "h3",
    "list",
    "quote",
    "pre",
    "table",
    "figure",
    "div",
    "br",
    "link",
)
_ARTICLE_ATTRIBUTES = (
    'class="post"',
    'id="content"',
    'class="entry-content"',
    'role="main"',
    'class="story-body"',
)


def generate_labelled_layouts(
    count: int = 400, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield an (HTML, main text) pair for each synthetic page."""
    rng = random.Random(seed)
    for _ in range(count):
        page = _PageGenerator(rng)
        yield page.html(), "\n".join(page.main_lines)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._random = rng
        self._article_style = rng.choice(
            ("semantic", "semantic", "marked", "marked", "bare")
        )
        # Even when the article has clear markup, the surrounding elements may use names the model doesn't recognize.
        self._style = rng.choice((self._article_style, self._article_style, "bare"))
        self.main_lines: list[str] = []

    def html(self) -> str:
        header = self._some(self._notice, self._masthead, self._menu, self._advert)
        main_column = self._some(self._menu, chance=0.2) + self._article()
        main_column += self._some(
            self._advert, self._links, self._comments, self._form, chance=0.35
        )
        if self._chance(0.5):
            main_column = self._box(main_column, "main", 'id="main"')
        sidebar = self._some(self._sidebar)
        footer = self._some(self._footer, self._notice)
        if self._style != "semantic" and self._chance(0.2):
            content = f"<table><tr><td>{self._menu()}</td><td>{main_column}</td><td>{sidebar}</td></tr></table>"
        else:
            content = self._wrapped(
                main_column + sidebar if self._chance(0.5) else sidebar + main_column
            )
        return f"<html><body>{self._wrapped(header + content + footer)}</body></html>"

    def _article(self) -> str:
        page_style, self._style = self._style, self._article_style
        article = self._titled_body()
        self._style = page_style
        return article

    def _titled_body(self) -> str:
        # Without markup cues, only text length distinguishes an article from the surrounding boilerplate.
        n_blocks = self._random.choice(
            (5, 8, 14) if self._style == "bare" else (1, 1, 2, 4, 8, 14, 40)
        )
        max_words = (
            90 if self._style == "bare" else self._random.choice((2, 12, 40, 90))
        )
        title = f"<h1>{self._line(1, 10)}</h1>" if self._chance(0.85) else ""
        if title and self._style == "semantic" and self._chance(0.3):
            title = f"<header>{title}</header>"
        parts = [self._block(max_words) for _ in range(n_blocks)]
        if self._chance(0.15):
            parts = [
                part.replace("<p>", "<div>").replace("</p>", "</div>") for part in parts
            ]
        if n_blocks > 4 and self._chance(0.25):
            parts = [
                self._box("".join(parts[i : i + 3]), "section", "")
                for i in range(0, n_blocks, 3)
            ]
        for builder in (
            self._advert,
            self._links,
            self._form,
            self._sidebar,
            self._notice,
        ):
            if self._chance(0.15) and (
                self._style != "bare" or builder in (self._links, self._form)
            ):
                parts.insert(self._random.randint(1, len(parts)), builder())
        body = (
            self._box("".join(parts), "div", 'class="text"')
            if self._chance(0.25)
            else "".join(parts)
        )
        if self._style != "bare":
            body += self._some(self._footer, self._comments, chance=0.15)
        markup = self._random.choice(
            ("article", "article", "main")
        ), self._random.choice(_ARTICLE_ATTRIBUTES)
        if self._chance(0.15):
            boilerplate = self._some(
                self._links, self._form, self._comments, chance=0.3
            )
            return f"<div>{title}{self._box(body, *markup)}{boilerplate}</div>"
        return self._box(title + body, *markup)

    def _block(self, max_words: int) -> str:
        kind = self._random.choice(_BLOCK_KINDS)
        if kind == "list":
            tag = self._random.choice(("ul", "ol"))
            return f"<{tag}>{''.join(f'<li>{self._line(1, 12)}</li>' for _ in range(3))}</{tag}>"
        if kind == "table":
            rows = (
                f"<tr><{cell}>{self._line(1, 3)}</{cell}><td>{self._line(1, 6)}</td></tr>"
                for cell in ("th", "td")
            )
            return f"<table>{''.join(rows)}</table>"
        line = (
            self._line(1, 8)
            if kind in ("h2", "h3", "figure")
            else self._line(1 + max_words // 8, max_words)
        )
        if kind == "link":
            words = line.split()
            start = self._random.randrange(len(words))
            before, link_text, after = map(
                " ".join, (words[:start], words[start : start + 5], words[start + 5 :])
            )
            return f"<p>{before} <a href='/'>{link_text}</a> {after}</p>"
        templates = {
            "quote": "<blockquote><p>{}</p></blockquote>",
            "figure": "<figure><img src='a.png'><figcaption>{}</figcaption></figure>",
            "br": "{}<br>",
        }
        return templates.get(kind, f"<{kind}>{{}}</{kind}>").format(line)

    def _masthead(self) -> str:
        template = self._random.choice(
            ("<h1><a href='/'>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "{}")
        )
        tagline = f"<p>{self._filler(3, 12)}</p>" if self._chance(0.5) else ""
        inner_html = (
            template.format(self._filler(1, 3))
            + tagline
            + self._some(self._menu, self._form, chance=0.4)
        )
        return self._box(
            inner_html,
            "header",
            self._random.choice(('id="header"', 'class="masthead"')),
        )

    def _menu(self) -> str:
        return self._box(self._link_list(1, 2), "nav", 'class="menu"')

    def _links(self) -> str:
        heading = f"<h3>{self._filler(1, 2)}</h3>" if self._chance(0.5) else ""
        return self._box(
            heading + self._link_list(3, 9),
            "div",
            self._random.choice(('class="related"', "")),
        )

    def _sidebar(self) -> str:
        blurb = f"<h3>{self._filler(1, 3)}</h3><p>{self._filler(5, 40)}</p>"
        return self._box(
            blurb + (self._link_list(1, 6) if self._chance(0.6) else ""),
            "aside",
            'id="sidebar"',
        )

    def _advert(self) -> str:
        inner_html = self._random.choice(
            ("{}", "<p>{}</p>", "<a href='/'>{}</a>")
        ).format(self._filler(2, 25))
        return self._box(
            inner_html,
            "div",
            self._random.choice(('class="ad"', 'class="sponsored-content"')),
        )

    def _notice(self) -> str:
        button = f"<button>{self._filler(1, 2)}</button>" if self._chance(0.5) else ""
        if self._style != "bare" and self._chance(0.3):
            return f"<p class='notice'>{self._filler(5, 35)}</p>"
        return self._box(
            f"<p>{self._filler(5, 35)}</p>{button}", "div", 'class="cookie-notice"'
        )

    def _form(self) -> str:
        prompt = f"<p>{self._filler(4, 20)}</p>" if self._chance(0.5) else ""
        return f"<form>{prompt}<label>{self._filler(1, 4)}</label><input><button>{self._filler(1, 2)}</button></form>"

    def _comments(self) -> str:
        max_comments, max_words = (4, 45) if self._style == "bare" else (12, 100)
        template = self._random.choice(
            (
                "<div><a href='/'>{0}</a></div><p>{1}</p>",
                "<b>{0}</b><p>{1}</p>",
                "<p>{1}</p>",
            )
        )
        template = self._box(template, "article", "") if self._chance(0.7) else template
        count = self._random.randint(1, max_comments)
        comments = (
            template.format(self._filler(1, 2), self._filler(3, max_words))
            for _ in range(count)
        )
        tag = "section" if self._style == "semantic" else "div"
        attribute = (
            ""
            if self._style == "bare"
            else self._random.choice(('id="comments"', 'class="post-comments"'))
        )
        return f"<{tag} {attribute}><h3>{self._filler(1, 3)}</h3>{''.join(comments)}</{tag}>"

    def _footer(self) -> str:
        footer_text = self._random.choice(("{}", "<p>{}</p>")).format(
            self._filler(3, 30)
        )
        return self._box(
            footer_text + (self._link_list(1, 2) if self._chance(0.5) else ""),
            "footer",
            'id="footer"',
        )

    def _link_list(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href='/'>{self._filler(min_words, max_words)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def _box(self, inner_html: str, semantic_tag: str, attribute: str) -> str:
        """Wrap HTML in the semantic tag or in a `div` with or without the attribute, depending on the page style."""
        if self._style == "semantic" and semantic_tag != "div":
            return f"<{semantic_tag} {attribute if self._chance(0.3) else ''}>{inner_html}</{semantic_tag}>"
        return f"<div {'' if self._style == 'bare' else attribute}>{inner_html}</div>"

    def _wrapped(self, inner_html: str) -> str:
        return self._random.choice(
            ("{}", "{}", "<div>{}</div>", "<div class='site-content'>{}</div>")
        ).format(inner_html)

    def _some(self, *builders, chance: float = 0.6) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _line(self, min_words: int, max_words: int) -> str:
        self.main_lines.append(self._filler(min_words, max_words))
        return self.main_lines[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        word_indices = range(self._random.randint(min_words, max_words))
        return " ".join(
            "".join(self._random.choices(string.ascii_lowercase, k=5))
            for _ in word_indices
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
