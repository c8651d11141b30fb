-- Every payment message, with its payload as "sent" if that is one JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS sent
FROM payment_messages
