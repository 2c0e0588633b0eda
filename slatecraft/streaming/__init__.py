"""Streaming jobs that update results incrementally as event or request files arrive."""
