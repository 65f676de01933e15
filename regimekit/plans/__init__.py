"""Composed jobs: loader, model rebuild and the monthly refresh."""
