"""The library stands alone: no imports of the entry module, no hand deletion of files."""

from __future__ import annotations

import ast
import pathlib

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "ridelake"


def _modules():
    return sorted(LIBRARY.rglob("*.py"))


def test_library_never_deletes_files_by_hand():
    banned = ("shutil.rmtree", "os.remove", "os.unlink", "os.rmdir", ".delete(")
    for path in _modules():
        text = path.read_text()
        hits = [b for b in banned if b in text]
        if path.name == "files.py":
            # The storage clock removes the scratch file it has just created, and nothing else.
            assert text.count(".delete(") == 1 and "fs.delete(p, False)" in text
            hits = [b for b in hits if b != ".delete("]
        assert not hits, (path, hits)
