import html
import re

import pyarrow.parquet as pq
import pytest

from yieldframe.llm.cli import run_job
from yieldframe.llm.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        run_job(JOBS, ["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_page_main_text_command_writes_article_text(spark, small_data, tmp_path):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?p>|<br>|</h1>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    run_job(
        JOBS,
        ["page_main_text", "--data", small_data, "--output", str(tmp_path / "texts")],
    )
    actual = {
        row["page_id"]: row["text"]
        for row in pq.read_table(tmp_path / "texts").to_pylist()
    }
    pages = pq.read_table(f"{small_data}/pages.parquet").to_pylist()
    assert actual == {page["page_id"]: extract_article(page["html"]) for page in pages}
