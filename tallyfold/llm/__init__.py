"""Operators that turn raw documents and web pages into a training corpus."""
