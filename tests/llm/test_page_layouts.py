"""Main text of pages whose articles lie in several containers."""

from __future__ import annotations

import pytest

from tessera.llm.html_text import best_path, main_text, read_blocks

BODY = "The body of the story goes on for a while. " * 20


@pytest.mark.parametrize("page", [
    "<body><article><h1>Head</h1><p>Intro</p><div class=body><p>{}</p></div></article></body>",
    "<body><div class=post><h1>Head</h1><p>Intro</p><div class=body><p>{}</p></div></div></body>",
    "<body><article><h1>Head</h1><p>Intro</p><table><tr><td>{}</td></tr></table></article></body>",
])
def test_text_beside_an_inner_container_stays(page):
    blocks = read_blocks(page.format(BODY))
    for path in (best_path(blocks), "body>div.post>div.body"):
        assert main_text(blocks, path) == f"Head\n\nIntro\n\n{BODY.strip()}"


@pytest.mark.parametrize("names", ["class='site has-sidebar'", "class=no-sidebar", "class='with-comments'", "class=search-result", "id=header-page"])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_layout_classes_around_the_article_do_not_drop_it(names, tag):
    page = f"<body><div {names}><{tag}><p>{BODY}</p></{tag}><div class=comments><p>Nice!</p></div></div><div class=ad>Buy</div></body>"
    assert [b.text for b in read_blocks(page)] == [BODY.strip()]
