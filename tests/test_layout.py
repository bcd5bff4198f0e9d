"""The library stands on its own: it imports nothing from outside the package."""

from __future__ import annotations

import ast
import pathlib
import sys

import riskloom

PACKAGE = pathlib.Path(riskloom.__file__).parent


def test_library_imports_only_itself_and_installed_packages():
    allowed = {"riskloom", "pyspark", "numpy", "pandas", "pyarrow", "regex", "tokenizers", "xxhash"} | sys.stdlib_module_names
    for path in PACKAGE.rglob("*.py"):
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            names = []
            if isinstance(node, ast.Import):
                names = [a.name for a in node.names]
            elif isinstance(node, ast.ImportFrom) and node.module:
                names = [node.module]
            for name in names:
                root = name.split(".")[0]
                assert root in allowed, (path, name)
