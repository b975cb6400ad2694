"""SQL expressions for vector norms."""

from starlex.functions.sql import bind_once


def l2_norm(vector: str) -> str:
    """Return the L2 (Euclidean) norm."""
    return f"sqrt(aggregate({vector}, 0D, (total, value) -> total + double(value) * value))"


def scale_to_norm(vector: str, target_norm: str) -> str:
    """Scale the vector to ``target_norm``. It is left unchanged if it is zero or ``target_norm`` is null."""
    factor = f"coalesce(try_divide({target_norm}, {l2_norm(vector)}), 1)"
    return bind_once(
        "factor", factor, f"transform({vector}, value -> float(value * factor))"
    )
