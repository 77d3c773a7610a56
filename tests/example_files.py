"""A small folder of text inputs small enough to check every result by reading. All lines are made up for the tests."""

from __future__ import annotations

from pathlib import Path

FILES = {
    # Movie 9 is in no catalog, rater 4 has no profile, and one rating is no number.
    "rating_lines.txt": ["1,1,4", "1,2,2", "2,1,5", "3,1,3", "2,9,1", "3,2,bad", "4,2,3", "short"],
    "movie_lines.txt/a.txt": ["1,Old name (1990),Drama", "2,Hills (2001),Drama", "3,Solo,Comedy"],
    "movie_lines.txt/b.txt": ["1,Harbor (1999),Drama|Comedy"],
    "user_lines.txt": ["1,M,20,x,y", "2,F,40,x,y", "3,F,17,x,y"],
    "review_lines.txt": ["1;Phòng đẹp, và SẠCH!;ROOM;CLEAN;positive", "2;phòng bẩn;ROOM;CLEAN;negative", "3;nhân viên đẹp;SERVICE;STAFF;positive",
                         "4;too short;ROOM", "5;phòng đẹp phòng;ROOM;PRICE;neutral"],
    "stopword_lines.txt": ["và", " Viên "],
}


def write_example(folder: Path) -> str:
    for name, lines in FILES.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return str(folder)
