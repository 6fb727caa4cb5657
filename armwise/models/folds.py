"""Fold assignment for cross-fitting: each fold's model is trained on the other folds."""


def assign_user_fold(n_folds: int) -> str:
    """Return SQL for the user's fold. It depends only on ``user_id``, so it covers new users."""
    return f"int(pmod(xxhash64('fold', user_id), {n_folds}))"
