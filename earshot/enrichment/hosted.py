"""Built-in model client for the analysis jobs, using the ``anthropic`` package's Messages API.

The package is an optional dependency, needed only on the executors. Credentials are read from the
executor environment, so they are never serialized into a task or exposed in a query plan.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from earshot.enrichment.calls import ModelClient, ModelClientFactory


def hosted_model(
    name: str,
    max_tokens: int = 16_000,
    retries: int = 5,
    open_client: Callable[..., Any] | None = None,
) -> ModelClientFactory:
    """Return a client factory for the hosted model ``name``.

    The API client retries with backoff, up to ``retries`` times, on rate limits, server errors
    and connection errors. ``open_client`` overrides the client constructor.
    """

    def create_client() -> ModelClient:
        if open_client is None:
            try:
                from anthropic import Anthropic
            except ImportError as error:
                raise RuntimeError(
                    "Install the anthropic package on the executors."
                ) from error
            client = Anthropic(max_retries=retries)
        else:
            client = open_client(max_retries=retries)

        def send_request(instructions: str, text: str) -> str:
            response = client.messages.create(
                model=name,
                max_tokens=max_tokens,
                system=instructions,
                messages=[{"role": "user", "content": text}],
            )
            if response.stop_reason != "end_turn":
                raise RuntimeError(f"The model stopped early: {response.stop_reason}")
            return "".join(
                block.text for block in response.content if block.type == "text"
            )

        return send_request

    return create_client
