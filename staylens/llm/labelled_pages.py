"""A small labelled training set for the default block classifier.

The pages are synthetic: common layouts filled with random words, since the classifier uses only
lengths, links and markup. For better accuracy on your own crawl, train on labelled pages from it.
"""

import random

from pyspark.sql import DataFrame, SparkSession

# Markup variants for each page section: semantic element, class or id name, and unmarked.
_MARKUP_TEMPLATES = {
    "header": ("<header>{}</header>", '<div id="header">{}</div>', "<div>{}</div>"),
    "menu": ("<nav>{}</nav>", '<div class="menu">{}</div>', "<div>{}</div>"),
    "notice": (
        "<dialog>{}</dialog>",
        '<div class="cookie-notice">{}</div>',
        "<div>{}</div>",
    ),
    "advert": (
        "<aside>{}</aside>",
        '<div class="advert">{}</div>',
        '<p><a href="/">{}</a></p>',
    ),
    "sidebar": ("<aside>{}</aside>", '<div class="sidebar">{}</div>', "<td>{}</td>"),
    "comments": (
        '<section id="comments">{}</section>',
        '<div class="replies">{}</div>',
        "",
    ),
    "form": ("<form>{}</form>", '<div class="newsletter">{}</div>', "<form>{}</form>"),
    "footer": ("<footer>{}</footer>", '<div class="footer">{}</div>', "<div>{}</div>"),
    "article": (
        "<article>{}</article>",
        '<div class="post-content">{}</div>',
        "<td>{}</td>",
    ),
}
_UNMARKED = 2


def generate_labelled_pages(
    spark: SparkSession, count: int = 270, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``html`` pages, each labelled with its expected ``main_text``."""
    pages = [
        _PageBuilder(random.Random(f"{seed}:{index}")).build(index)
        for index in range(count)
    ]
    return spark.createDataFrame(pages, "html string, main_text string")


class _PageBuilder:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._main: list[str] = []

    def build(self, page_index: int) -> tuple[str, str]:
        boilerplate_style, content_style = divmod(page_index % 9, 3)

        def render_section(name: str, inner_html: str, probability: float) -> str:
            return (
                _MARKUP_TEMPLATES[name][boilerplate_style].format(inner_html)
                if self._happens(probability)
                else ""
            )

        # Unmarked boilerplate is distinguishable from an article only if it is short or link-heavy.
        max_words = 12 if boilerplate_style == _UNMARKED else 80
        body = [self._kept("h1", 2, 14)]
        for _ in range(self._chance.randint(1, 10)):
            body += [
                self._passage(),
                render_section("advert", self._words(2, max_words), 0.1),
            ]
        body += [
            self._kept("p", 30, 120),
            self._passage(),
            self._links() * self._happens(0.3),
        ]
        non_article_html = self._paragraphs(60) * (
            content_style != _UNMARKED and self._happens(0.5)
        )
        sections = [
            render_section("notice", self._paragraphs(max_words), 0.4),
            render_section(
                "header", f"<h2>{self._words(1, 4)}</h2>{self._paragraphs(8)}", 0.7
            ),
            render_section("menu", self._links(), 1),
            render_section("advert", self._words(2, max_words), 0.4),
            _MARKUP_TEMPLATES["article"][content_style].format("".join(body)),
            non_article_html,
            render_section("comments", self._paragraphs(max_words), 0.5),
            render_section("sidebar", self._links() + self._paragraphs(max_words), 0.6),
            render_section("form", self._paragraphs(max_words) + "<input>", 0.3),
            render_section("footer", self._links() + self._paragraphs(max_words), 0.9),
        ]
        return f"<html><body>{''.join(sections)}</body></html>", "\n".join(self._main)

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(f"{self._chance.getrandbits(24):x}" for _ in range(count))

    def _paragraphs(self, max_words: int) -> str:
        count = self._chance.randint(1, 2)
        return "".join(f"<p>{self._words(1, max_words)}</p>" for _ in range(count))

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 7)}</a>'
            for _ in range(self._chance.randint(2, 6))
        ]
        return (
            f"<ul><li>{self._chance.choice(['<li>', '<li>', ' | ']).join(links)}</ul>"
        )

    def _passage(self) -> str:
        random_value = self._chance.random()
        if random_value < 0.1:
            return self._kept("h2", 1, 8) + self._kept("p", 10, 120)
        if random_value < 0.2:
            return f"<ul>{''.join(self._kept('li', 1, 15) for _ in range(3))}</ul>"
        return (
            self._kept("p", 1, 12) if random_value < 0.45 else self._kept("p", 12, 200)
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Render an article block and record it as main text. Its first words may be a link."""
        words = self._words(min_words, max_words).split()
        self._main.append(" ".join(words))
        n_link_words = int(len(words) * self._chance.uniform(0, 0.75)) * self._happens(
            0.3
        )
        link = f'<a href="/">{" ".join(words[:n_link_words])}</a> ' * bool(n_link_words)
        return f"<{tag}>{link}{' '.join(words[n_link_words:])}</{tag}>"
