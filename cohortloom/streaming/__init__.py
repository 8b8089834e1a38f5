"""Update tables incrementally as new fact files arrive."""
