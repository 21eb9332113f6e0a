"""Jobs that start from folders of files, on files the tests write (made up for them)."""

from __future__ import annotations

import json

from quarry.plans import crawl
from quarry.sources import scan_whole_files


def save(folder, user, saved_at, response_id, text):
    page = folder / f"user={user}" / f"saved_at={saved_at}" / f"response_id={response_id}"
    page.mkdir(parents=True)
    (page / "page.json").write_text(text)


def ranking(url, at, page, year, *rows):
    table = "".join(f'<tr align="right"><td>{r}</td><td>{m}</td><td>{f}</td>' for r, m, f in rows)
    return f"<!-- saved https://names.example/popular/{url}.html at {at} as {page} -->\n<h3>Popularity in {year}</h3>\n{table}"


def test_name_trends_read_only_ranking_files(spark, tmp_path):
    pages = {
        "popular-a.html": ranking(1990, 5, 1, 1990, (1, "Tom", "Léa"), (30, "Max", "Tom")),
        "popular-b.html": ranking(1992, 5, 2, 1992, (4, "Tom", "Zoé")),
        "popular-c.html": ranking(1992, 9, 3, 1992, (7, "Tom", "Léa")),
        "popular-d.html": ranking(19921, 1, 4, 1992, (5, "Tom", "Ida")),
        "page-e.html": ranking(1991, 5, 5, 1991, (1, "Léa", "Max")),
        "popular-f.html": ranking(1990, 9, 6, "none", (1, "Max", "Max")).replace("1990.html", "1993.html"),
    }
    for name, text in pages.items():
        (tmp_path / name).write_text(text)
    assert all("popular-" in f for f in scan_whole_files(spark, str(tmp_path), names="popular-*").inputFiles())
    got = sorted(map(tuple, crawl.first_name_trends(spark, str(tmp_path)).collect()))
    assert got == [("Ida", 1992, 5, None, None, None), ("Léa", 1990, 1, None, None, None), ("Léa", 1992, 7, 1990, 1, -6),
                   ("Max", 1990, 30, None, None, None), ("Tom", 1990, 1, None, None, None), ("Tom", 1992, 5, 1990, 1, -4)]


def test_pages_that_share_a_file_count_like_pages_of_their_own(spark, tmp_path):
    pages = [ranking(1990, 5, 1, 1990, (1, "Tom", "Léa")), ranking(1992, 5, 2, 1992, (4, "Tom", "Zoé")), ranking(1992, 9, 3, 1992, (7, "Tom", "Léa"))]
    (tmp_path / "popular-all.json").write_text("".join(json.dumps({"value": page}) + "\n" for page in pages))
    (tmp_path / "page-all.json").write_text(json.dumps({"value": ranking(1991, 5, 4, 1991, (1, "Tom", "Léa"))}))
    got = sorted(map(tuple, crawl.first_name_trends(spark, str(tmp_path), packed=True).collect()))
    assert got == [("Léa", 1990, 1, None, None, None), ("Léa", 1992, 7, 1990, 1, -6),
                   ("Tom", 1990, 1, None, None, None), ("Tom", 1992, 7, 1990, 1, -6)]
