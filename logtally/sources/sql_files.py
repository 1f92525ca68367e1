"""Run user-provided Spark SQL files containing view definitions and saved queries."""

import re
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.files import Location

# Matches a semicolon or a token that may contain one (raw or plain string, quoted name, comment).
_QUOTE_COMMENT_OR_END = re.compile(
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
    r"|--[^\n]*|/\*(?!\+)|;",
    re.DOTALL,
)
_COMMENT_BRACKET = re.compile(r"/\*|\*/")
_PLAIN_VIEW = re.compile(
    r"CREATE\s+(OR\s+REPLACE\s+)?VIEW(\s+IF\s+NOT\s+EXISTS)?\b", re.IGNORECASE
)


def bundled_sql_path(relative_path: str) -> str:
    """Return the URI of a file or directory under this package's ``sql`` directory."""
    return f"file:{files('logtally') / 'sql' / relative_path}"


def split_statements(text: str) -> list[str]:
    """Split a SQL script into statements, dropping comments and empty statements."""
    statements, position = [""], 0
    while match := _QUOTE_COMMENT_OR_END.search(text, position):
        statements[-1] += text[position : match.start()]
        position = (
            _find_comment_end(text, match.start()) if match[0] == "/*" else match.end()
        )
        if match[0] == ";":
            statements.append("")
        else:
            statements[-1] += " " if match[0].startswith(("--", "/*")) else match[0]
    statements[-1] += text[position:]
    return [statement for statement in map(str.strip, statements) if statement]


def register_view_file(
    spark: SparkSession,
    path: str,
    variables: Mapping[str, str] | None = None,
    temporary: bool = False,
) -> bool:
    """Run each statement in a SQL file in order, or return ``False`` if the file is missing.

    ``${name}`` placeholders are substituted from ``variables`` first. With ``temporary``, a plain
    ``CREATE VIEW`` creates a session-scoped view, which can reference other temporary views.
    """
    file = Location(spark, path)
    if not file.exists():
        return False
    for statement in split_statements(file.read_text()):
        for name, value in (variables or {}).items():
            statement = statement.replace(f"${{{name}}}", value)
        if temporary and (match := _PLAIN_VIEW.match(statement)):
            statement = f"CREATE OR REPLACE TEMPORARY VIEW{statement[match.end() :]}"
        spark.sql(statement)
    return True


def register_view_folder(spark: SparkSession, views_dir: str) -> list[str]:
    """Register temporary views from every ``*.sql`` file, in file name order.

    Returns the names of the executed files, or an empty list if the directory is missing.
    """
    entries = Location(spark, views_dir).children()
    view_files = [file for file in entries if file.name.endswith(".sql")]
    for file in view_files:
        register_view_file(spark, file.uri, temporary=True)
    return [file.name for file in view_files]


def run_query_file(spark: SparkSession, path: str) -> DataFrame:
    """Run a SQL script in the session and return the result of its last statement."""
    statements = split_statements(Location(spark, path).read_text())
    if not statements:
        raise ValueError(f"{path} holds no statement")
    return [spark.sql(statement) for statement in statements][-1]


def _find_comment_end(text: str, start: int) -> int:
    """Return the end offset of the block comment at ``start``. Spark SQL allows these to nest."""
    depth = 0
    for delimiter in _COMMENT_BRACKET.finditer(text, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise ValueError("a comment is not closed")
