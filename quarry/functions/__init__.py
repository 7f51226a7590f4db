"""Column-expression builders: every function returns a Spark ``Column`` (or
adds columns to a DataFrame) so the logic runs inside whole-stage codegen."""
