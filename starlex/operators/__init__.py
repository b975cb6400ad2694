"""DataFrame operators. They take and return DataFrames or fitted models, and never reference input or output paths."""
