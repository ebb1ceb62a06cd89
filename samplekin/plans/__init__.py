"""Batch jobs. Each reads a ``Workspace``, chains operators, and writes its outputs there.

A job interrupted at any point is safe to rerun.
"""
