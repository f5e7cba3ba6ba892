"""Degree statistics, rankings and distribution fits for directed graphs stored as edge lists."""
