-- Providers named by the assessment cases, with name, phone and billing address.
SELECT DISTINCT c.providerId AS id_organization, o.name, o.phone, o.billingAddress AS address
FROM assessment_cases c LEFT JOIN organizations o ON c.providerId = o.id
WHERE c.providerId IS NOT NULL
