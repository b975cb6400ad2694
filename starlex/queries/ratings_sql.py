"""DuckDB reference SQL for the query in ``queries.ratings`` that does not require running a model."""

_MATRIX_SELECTS = [
    f"SELECT model_name, width, '{name}', [len({name}), len({name}[1])], flatten({name}) FROM rating_models"
    for name in ("input_kernel", "recurrent_kernel", "hidden_kernel")
]
_VECTOR_SELECTS = [
    f"SELECT model_name, width, '{name}', [len({name})], {name} FROM rating_models"
    for name in ("gate_bias", "hidden_bias", "output_kernel")
]
_SCALAR_SELECT = (
    "SELECT model_name, width, 'output_bias', [1], [output_bias] FROM rating_models"
)

RATING_MODEL_TENSORS_SQL = f"""
SELECT model_name, tensor, shape::INTEGER[] AS shape, weights, width,
    (SELECT count(*) FROM word_vectors) AS vocabulary_size
FROM ({" UNION ALL ".join([*_MATRIX_SELECTS, *_VECTOR_SELECTS, _SCALAR_SELECT])}) AS tensors (model_name, width, tensor, shape, weights)
WHERE len(weights) > 0"""
